"""statcube: statistical time-series cubes on Spark.

Building-statistics style cubes (monthly approvals, quarterly activity,
time-series workbooks) are landed as long observation tables and decoded
spreadsheet cells. The package turns them into analysis-ready tables with
plain DataFrame operators: revision selection, measure pivots, period grids,
trailing sums, code-list decoding, period labels and CSV export.

Layout:

- ``sources``   declared-schema readers, message/workbook decoders, CSV sink
- ``functions`` column expressions (periods, labels, numbers, request keys)
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     the jobs: compositions of operators over the landed tables
- ``streaming`` incremental and streaming versions of the upsert jobs
"""

__version__ = "0.1.0"
