"""Removing lines that many documents share, such as menus and notices.

Every line is hashed. The hashes are dealt to tasks by range and sorted by hash, then by
document from the last to the first, then by position. One look along this order shows
the first occurrence of each line, which stays, and the later ones.

A line that is in a good part of all documents would be more than one task can hold. Such
hashes are few: at most 1,000 can each make up a thousandth of all lines. They are counted
before the shuffle and their lines never leave their task.

The result is a bitmap of kept lines for each document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statcube.llm.corpus import read, stored

# Code points of a line that counts, and documents that must share it.
MIN_LENGTH = 20
MIN_DOCUMENTS = 3

# A hash with a larger share of all lines than one in this number is counted apart.
FREQUENT = 1000

_SPACES = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bitmaps of documents that lose lines: ``doc_id``, ``text_hash``, ``n_dropped``, ``keep``.

    Lines end at line feeds. They are the same if they differ only in white space at their
    ends and in the case of A-Z. A line of ``min_length`` code points or more that
    ``min_documents`` documents hold stays in the one with the largest id only.

    ``keep`` lists the words of a bitmap that are not all ones, each with its number: bit i of word w
    is 1 if line 64 * w + i stays. Rows of one id are one document, and so are those without an id,
    which comes before all others; ``text_hash`` tells their texts apart. A null text has no lines that
    count. Other columns of ``docs`` are not read.
    """
    text = F.col(text_column).cast("string")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text")).filter(
        F.char_length("text") >= min_length)
    lines = (texts.select("doc_id", "text_hash", F.posexplode(F.split(ascii_lower(F.col("text")), "\n")).alias("line", "key"))
             .withColumn("key", F.btrim("key", F.lit(_SPACES))).filter(F.char_length("key") >= min_length))
    # Two hashes of different seeds, so that different lines do not meet.
    hashed = stored(lines.select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"),
                                 "doc_id", "text_hash", "line"), "lines/hashed")
    dropped = _dropped(hashed, min_documents).select("doc_id", "text_hash", F.floor(F.col("line") / 64).cast("int").alias("word"),
                                                     F.expr("shiftleft(1L, line % 64)").alias("bit"))
    words = dropped.groupBy("doc_id", "text_hash", "word").agg(F.bit_or("bit").alias("bits"))
    return words.groupBy("doc_id", "text_hash").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.array_sort(F.collect_list(F.struct("word", F.bitwise_not("bits").alias("bits")))).alias("keep"))


def _dropped(hashed: DataFrame, min_documents: int) -> DataFrame:
    """Lines that other documents keep."""
    key = ["hash", "check"]
    # The estimate only decides which way a line goes; both ways are exact.
    top = hashed.agg(F.count("*").alias("lines"), F.expr(f"approx_top_k(hash, {FREQUENT}, {10 * FREQUENT})").alias("top"))
    frequent = top.select("lines", F.explode("top").alias("top")).filter(F.col("top.count") * FREQUENT > F.col("lines")).select("top.item")
    frequent = F.broadcast(stored(frequent.toDF("hash"), "lines/frequent"))

    apart = hashed.join(frequent, "hash", "left_semi")
    shared = (apart.select(*key, "doc_id").distinct().groupBy(*key).agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
              .filter(F.col("documents") >= min_documents))
    common = apart.join(F.broadcast(shared), key).filter(~F.col("doc_id").eqNullSafe(F.col("last")))

    others = hashed.join(frequent, "hash", "left_anti").repartitionByRange(*key).sortWithinPartitions(*key, F.desc("doc_id"), "line")
    one_line = Window.partitionBy(*key)
    document = F.dense_rank().over(one_line.orderBy(F.desc("doc_id")))
    rare = (others.withColumn("document", document).withColumn("documents", F.max("document").over(one_line))
            .filter((F.col("document") > 1) & (F.col("documents") >= min_documents)))
    return common.select(hashed.columns).unionByName(rare.select(hashed.columns))


def with_kept_lines(docs: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text`` without dropped lines, ``n_lines`` (before) and ``n_dropped`` of each row of ``docs``.

    ``bitmaps`` are those of ``repeated_lines``. A null text becomes one empty line.
    """
    # Words of ones between those in the list are filled in, for direct access.
    full = bitmaps.select(F.col("doc_id").alias("of"), "text_hash", "n_dropped", F.expr(
        "flatten(transform(keep, (k, i) -> concat(array_repeat(-1L, k.word - if(i = 0, 0, keep[greatest(i - 1, 0)].word + 1)), array(k.bits))))"
    ).alias("bits"))
    text = F.col(text_column).cast("string")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("hash"), F.coalesce(text, F.lit("")).alias("text"))
    joined = rows.join(full, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("text_hash")), "left")
    kept = F.expr("array_join(filter(split(text, '\n'), (x, i) -> shiftright(coalesce(get(bits, i div 64), -1L), i % 64) & 1 = 1), '\n')")
    return joined.select("doc_id", F.when(F.col("bits").isNull(), F.col("text")).otherwise(kept).alias("text"),
                         F.size(F.split("text", "\n")).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that later documents repeat: counts, and a digest of the text that is left."""
    docs = read(spark, folder, "documents")
    return with_kept_lines(docs, repeated_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
