"""Revision selection: the current value of every observation.

The same observation lands many times: in every shard message, in later
releases that revise it, and sometimes as exact repeats. The current row of
an observation key is the one with the latest ``prepared_at``, then the latest
``landed_at``, then the greatest ``message_id``; rows still tied keep the
greater value, null lowest. NaN counts as null.

The selection is an aggregate of ``max(struct(...))``, not a window. Spark sorts
for it, and keeps a task's rows in memory meanwhile, so large jobs first bring the
rows of a key together in tasks of bounded size (:func:`spread`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.functions.numbers import nan_to_null

ORDER_FIELDS = ("prepared_at", "landed_at", "message_id")

# Observations that a task sorts at once: some 300 to 500 MB of memory.
TASK_ROWS = 500_000


def spread(rows: DataFrame, key: Sequence[str], sized_by: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt by ``key`` to a task for every :data:`TASK_ROWS` of them.

    There are at least as many tasks as the session has shuffle partitions. Later aggregates and windows
    whose keys contain ``key`` need no other exchange. The number is given since Spark otherwise
    merges partitions by their compressed size. Observations compress so well that its tasks would
    hold gigabytes. Where ``rows`` take long to count, ``sized_by`` is a table of about as many.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = (rows if sized_by is None else sized_by).count()
    return rows.repartition(max(least, -(-count // TASK_ROWS)), *key)


def current_observations(obs: DataFrame, key: Sequence[str], carry: Sequence[str] = (),
                         value: str = "obs_value") -> DataFrame:
    """One row per ``key``: the current value, its release fields and ``carry`` columns."""
    key, carry = list(key), list(carry)
    order = F.struct(*[F.col(c) for c in ORDER_FIELDS], nan_to_null(value).alias(value),
                     *[F.col(c) for c in carry])
    return (obs.groupBy(*key).agg(F.max(order).alias("_cur"))
            .select(*key, *[F.col(f"_cur.{c}").alias(c) for c in [value, *ORDER_FIELDS, *carry]]))


def current_with_counts(obs: DataFrame, key: Sequence[str], carry: Sequence[str] = (),
                        value: str = "obs_value") -> DataFrame:
    """As :func:`current_observations`, plus ``n_rows`` and ``n_versions``.

    ``n_rows`` counts the key's rows, repeats included; ``n_versions`` counts
    its distinct ``(prepared_at, value)`` pairs, null counting as a value.
    Both stages aggregate map-side first.
    """
    key, carry = list(key), list(carry)
    versions = version_table(obs, key, carry, value)
    return merge_versions(versions, key, carry, value)


def version_table(obs: DataFrame, key: Sequence[str], carry: Sequence[str] = (),
                  value: str = "obs_value") -> DataFrame:
    """One row per key and distinct ``(prepared_at, value)``.

    ``n`` counts the rows; ``landed_at`` and ``message_id`` (and ``carry``)
    come from the pair's latest row. The table is closed under union and
    re-aggregation (:func:`combine_versions`), which makes it the state of
    incremental and streaming upserts.
    """
    key, carry = list(key), list(carry)
    latest = F.struct(F.col("landed_at"), F.col("message_id"), *[F.col(c) for c in carry])
    return (spread(obs.withColumn(value, nan_to_null(value)), key)
            .groupBy(*key, "prepared_at", value)
            .agg(F.count(F.lit(1)).alias("n"), F.max(latest).alias("_l"))
            .select(*key, "prepared_at", value, "n",
                    *[F.col(f"_l.{c}").alias(c) for c in ["landed_at", "message_id", *carry]]))


def combine_versions(versions: DataFrame, key: Sequence[str], carry: Sequence[str] = (),
                     value: str = "obs_value") -> DataFrame:
    """Re-aggregate a union of version tables into one version table."""
    key, carry = list(key), list(carry)
    latest = F.struct(F.col("landed_at"), F.col("message_id"), *[F.col(c) for c in carry])
    return (versions.groupBy(*key, "prepared_at", value)
            .agg(F.sum("n").alias("n"), F.max(latest).alias("_l"))
            .select(*key, "prepared_at", value, "n",
                    *[F.col(f"_l.{c}").alias(c) for c in ["landed_at", "message_id", *carry]]))


def merge_versions(versions: DataFrame, key: Sequence[str], carry: Sequence[str] = (),
                   value: str = "obs_value") -> DataFrame:
    """Current row per key from a version table, with ``n_rows`` and ``n_versions``."""
    key, carry = list(key), list(carry)
    order = F.struct(*[F.col(c) for c in ORDER_FIELDS], F.col(value), *[F.col(c) for c in carry])
    return (versions.groupBy(*key)
            .agg(F.max(order).alias("_cur"), F.sum("n").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"))
            .select(*key, *[F.col(f"_cur.{c}").alias(c) for c in [value, *ORDER_FIELDS, *carry]],
                    "n_rows", "n_versions"))
