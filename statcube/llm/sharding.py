"""Shards under a byte limit, by extendible hashing.

Documents are placed by the leading bits of a hash. One shard holds all at first; a
shard over the limit splits on the next bit, and only such a shard. The bits that a
document needs are thus the fewest at which its shard fits.

All levels are worked out at once on sums by hash prefix, which are few, and not on
the documents. Should prefixes of that length still be too large, the documents in
them alone go through another round with more bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.llm.corpus import read, stored

SHARD_BYTES = 64 * 2 ** 20

HASH_BITS = 63


def _prefix(bits: Column | int) -> Column:
    return F.expr(f"shiftrightunsigned(hash, cast({HASH_BITS} - ({bits}) as int))")


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``hash``, ``n_bytes``, ``shard`` (its bits as text, empty for
    the only shard), ``depth`` (their number), ``shard_bytes`` and ``shard_docs``.

    Null texts have 0 bytes. The hash covers id and text, so repeated or null ids still
    spread. A shard goes over the limit only where bits cannot help: a single document
    larger than the limit, or rows repeated exactly.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    open_rows = stored(docs.select(
        F.col(id_column).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_column), text), 64 - HASH_BITS).alias("hash")), "sharding")
    total = open_rows.agg(F.sum("n_bytes")).first()[0] or 0
    # Sixteen prefixes to a shard on average: most shards are settled by then.
    low, high = 0, min(HASH_BITS, math.ceil(math.log2(max(1, total / limit))) + 4)
    placed = []
    while True:
        settled = _settle(open_rows, limit, low, high)
        rows = open_rows.withColumn("cell", _prefix(high)).join(settled, "cell", "left")
        placed.append(rows.filter(F.col("depth").isNotNull()))
        too_large = settled.filter(F.col("depth").isNull()).select("cell")
        if high == HASH_BITS or too_large.isEmpty():
            break
        open_rows = stored(open_rows.withColumn("cell", _prefix(high)).join(too_large, "cell", "left_semi")
                           .drop("cell"), "sharding")
        low, high = high + 1, min(HASH_BITS, high + 8)
    result = placed[0]
    for more in placed[1:]:
        result = result.unionByName(more)
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(shiftrightunsigned(hash, "
                                                            f"{HASH_BITS} - depth)), depth, '0')"))
    return result.select("doc_id", "hash", "n_bytes", bits.alias("shard"), "depth", "shard_bytes", "shard_docs")


def _settle(rows: DataFrame, limit: int, low: int, high: int) -> DataFrame:
    """For each prefix of ``high`` bits: the fewest bits, from ``low`` on, at which its shard fits
    (null: none yet), with that shard's size."""
    cells = (rows.groupBy(_prefix(high).alias("cell"))
             .agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_docs"),
                  F.min("hash").alias("first"), F.max("hash").alias("last")))
    branches = (cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high))))
                .withColumn("branch", F.expr(f"shiftrightunsigned(cell, {high} - depth)")))
    sums = (branches.groupBy("depth", "branch")
            .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_docs").alias("shard_docs"),
                 F.min("first").alias("first"), F.max("last").alias("last"))
            # Rows of one hash can't be parted.
            .filter((F.col("shard_bytes") <= limit) | (F.col("first") == F.col("last")))
            .drop("first", "last"))
    found = (branches.select("cell", "depth", "branch").join(sums, ["depth", "branch"], "left")
             .groupBy("cell").agg(F.min(F.when(F.col("shard_bytes").isNotNull(),
                                               F.struct("depth", "shard_bytes", "shard_docs"))).alias("fit")))
    return found.select("cell", "fit.*")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES, id_column: str = "doc_id",
                 text_column: str = "text") -> None:
    """Write ``docs`` as Parquet with a folder for each shard (``shard_bits=b...``), each written by one task."""
    places = (assign_shards(docs, limit, id_column, text_column)
              .select("hash", F.concat(F.lit("b"), "shard").alias("shard_bits")).distinct())
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    hashed = docs.drop("shard_bits", "hash").withColumn(
        "hash", F.shiftrightunsigned(F.xxhash64(F.col(id_column), text), 64 - HASH_BITS))
    (hashed.join(places, "hash").drop("hash").repartition("shard_bits")
     .write.partitionBy("shard_bits").parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with shards of 64 MiB at most."""
    return assign_shards(read(spark, folder, "documents"))
