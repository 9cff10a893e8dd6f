"""Token counts of texts, kept in a cache under content and tokenizer digests.

A text's count is looked up by the SHA-256 digests of its content and of the
tokenizer file. Only contents that the cache lacks are encoded, each once however
many documents repeat it, and their counts are appended to the cache.

The content is normalised only as far as the count allows: null becomes the
empty text. Changing case, spaces or Unicode forms would change counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.llm.corpus import read
from statcube.llm.tokenizing import read_tokenizer, text_encoder, tokenizer_path
from statcube.session import stable_dir

CACHE_COLUMNS = "content_digest string, tokenizer_digest string, n_tokens long"

# The longest text, in tokens, that fits the training window.
TOKEN_LIMIT = 1024


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, limit: int = TOKEN_LIMIT,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``cache`` is a folder that runs share; it is made if it is missing. Null and
    empty texts have 0 bytes and 0 tokens. Repeated rows and null ids are kept.
    Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer_file)
    version = hashlib.sha256(definition.encode()).hexdigest()
    spark.createDataFrame([], CACHE_COLUMNS).write.mode("ignore").parquet(cache)

    content = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    keyed = docs.select(F.col(id_column).alias("doc_id"), content.alias("content"),
                        F.sha2(content.cast("binary"), 256).alias("content_digest"))
    missing = (keyed.join(_known(spark, cache, version), "content_digest", "left_anti")
               .groupBy("content_digest").agg(F.first("content").alias("content")))
    counted = missing.mapInArrow(lambda batches: _count(batches, definition), "content_digest string, n_tokens long")
    (counted.select("content_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens")
     .write.mode("append").parquet(cache))

    return (keyed.select("doc_id", "content_digest", F.octet_length("content").cast("long").alias("n_bytes"))
            .join(_known(spark, cache, version), "content_digest", "left")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def _known(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer. Runs at the same time may have appended a content twice."""
    return (spark.read.schema(CACHE_COLUMNS).parquet(cache).filter(F.col("tokenizer_digest") == version)
            .groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens")))


def _count(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    encode = text_encoder(definition, len)
    for batch in batches:
        counts = [sum(pieces) for pieces in encode(batch.column("content").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("content_digest"), pa.array(counts, pa.int64())],
                                         ["content_digest", "n_tokens"])


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte and token counts of every document, by the byte-level vocabulary of 50,257 tokens.

    The cache stays in the shared folder, so a later run encodes only texts that are new.
    """
    return count_tokens(read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                        stable_dir(spark, "token_counts"))
