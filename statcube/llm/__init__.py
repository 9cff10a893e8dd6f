"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with an interface of its own (a DataFrame in, a
DataFrame out) and, at its end, the job that applies it to a folder of tables.
Functions that run inside tasks are imported by the executors, so the package
must be installed there or sent along (``--py-files``).
"""
