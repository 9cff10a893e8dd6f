"""From raw documents to a token corpus: the stages in order, each on what the last one kept.

    from corpus_pipeline import run
    run(spark, "/data/landed")

The folder holds the tables ``documents``, ``labels`` and ``benchmark``. Every stage is
written to the shared folder as Parquet and read again by the next, so a lost executor
repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.llm.corpus import read, stored
from statcube.llm.decontamination import without_passages
from statcube.llm.mixing import mix
from statcube.llm.quality import THRESHOLD, scorer, train
from statcube.llm.shingle_join import similar_documents
from statcube.llm.token_files import read_token_files, write_token_files
from statcube.llm.tokenizing import tokenizer_path
from statcube.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from the folder's labels."""
    score = scorer(train(docs, read(spark, folder, "labels")))
    return docs.filter(score("text") >= THRESHOLD)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicate rows, the one with the smallest id, or any if none has an id. Rows without words stay."""
    # Ids can be missing or repeated, so each row gets a key, which storing makes final.
    rows = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "distinct/rows")
    alike = stored(similar_documents(rows, id_column="row_key").select(F.col("doc_id").alias("row_key"), "component_id"),
                   "distinct/components")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = rows.select("row_key", "doc_id").join(alike, "row_key").groupBy("component_id").agg(first.alias("row_key"))
    repeats = stored(alike.select("row_key").join(kept, "row_key", "left_anti"), "distinct/repeats")
    return rows.join(repeats, "row_key", "left_anti").select(docs.columns)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the folder's benchmark."""
    return without_passages(docs, read(spark, folder, "benchmark"))


def sample_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample with the target shares of sources, languages and topics."""
    return mix(docs).filter("selected").select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents, and where each document is in them."""
    corpus = run_dir(spark, "token_files")
    write_token_files(docs, tokenizer_path("word_bpe_49k.json"), corpus)
    return read_token_files(spark, corpus)


STAGES = [("quality", keep_good), ("near duplicates", keep_distinct), ("decontamination", drop_benchmarks),
          ("mixture", sample_mixture), ("token files", write_tokens)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; the result lists the token corpus by document."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '_')}")
    return docs
