"""Comparing all members of a group without gathering a large group in one task.

A group is cut into blocks of bounded size, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, group: Sequence[str], member: str, block_size: int) -> DataFrame:
    """``rows`` with ``side`` (the row's block), ``left`` and ``right`` (the pair of blocks it is sent to).

    Rows that share ``group``, ``left`` and ``right`` are compared: all with each other if
    both blocks are one, else those of one side with those of the other. A group that
    fits one block is sent once. Groups of a single row are left out.
    """
    sizes = (rows.groupBy(*group).agg(F.count("*").alias("_size")).filter("_size > 1")
             .withColumn("_blocks", F.ceil(F.col("_size") / block_size).cast("int")).drop("_size"))
    cut = (rows.join(sizes, list(group))
           .withColumn("side", F.pmod(F.xxhash64(F.lit("block"), member), F.col("_blocks")).cast("int")))
    sent = (cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("left", F.least("side", "_other")).withColumn("right", F.greatest("side", "_other"))
            .drop("_blocks", "_other"))
    # Dealt by group alone, all blocks of a group would meet in one task. A given number of tasks
    # also keeps Spark from merging them: the rows are few, the comparisons many.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sent.repartition(tasks, *group, "left", "right")


def least_reachable(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``nodes``, the smallest one that links lead to. ``a`` and ``b`` are positions,
    and every link is there in both directions."""
    least = nodes.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        if (least == before).all():
            return least
