"""Mixing sources to target weights, by raking.

Documents are counted in cells of source, language and topic. Iterative proportional
fitting scales the cells' token weights until they add up to the target share of each
source, each language and each topic. A document is then kept with the probability
(cell weight / cell tokens), so the sample has the target mixture on average.

No cell can give more tokens than it has. Weights are therefore held at the cell's
tokens while fitting, and the other cells make up for it as far as they can.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statcube.llm.corpus import read, stored

MARGINALS = ("source", "lang", "topic")

# A share becomes share ** power before scaling: below 1, large groups shrink and small ones grow.
TARGETS: Mapping[str, float | Mapping[str, float]] = {"source": 0.7, "lang": 0.8, "topic": 0.95}

# The share of all tokens that the sample should have.
KEEP = 0.8

ROUNDS = 8

# Topic -> text that shows it; the first that occurs counts. Other documents are "prose".
TOPIC_MARKS = {"licence": ["icensed under", "icense"], "contact": ["@"], "links": ["://"], "table": [" | "]}


def topic_of(text: Column) -> Column:
    """A coarse topic by marks in the whole text."""
    topic = F.lit("prose")
    for name, marks in reversed(TOPIC_MARKS.items()):
        found = F.lit(False)
        for mark in marks:
            found = found | F.contains(text, F.lit(mark))
        topic = F.when(found, name).otherwise(topic)
    return topic


def word_count(text: Column) -> Column:
    """White-space characters plus one: a token weight that needs no tokenizer. Null and empty texts count 0."""
    return F.when(F.coalesce(F.length(text), F.lit(0)) == 0, 0).otherwise(
        F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1).cast("long")


def rake(cells: DataFrame, targets: Mapping[str, float | Mapping[str, float]] = TARGETS, keep: float = KEEP,
         rounds: int = ROUNDS) -> DataFrame:
    """``cells`` (marginal columns and ``n_tokens``) with a fitted ``weight`` in tokens.

    A target is a power of the observed shares or a mapping of values to weights; values
    that the mapping leaves out get nothing. Null is a value of its own.
    """
    everything = Window.partitionBy(F.lit(0))
    fitted = cells.withColumn("budget", keep * F.sum("n_tokens").over(everything))
    for name, target in targets.items():
        own = Window.partitionBy(name)
        if isinstance(target, Mapping):
            share = F.coalesce(F.create_map(*[F.lit(x) for pair in target.items() for x in pair])[F.col(name)], F.lit(0.0))
        else:
            share = F.pow(F.sum("n_tokens").over(own), F.lit(target))
        fitted = fitted.withColumn(f"to_{name}", share).withColumn("_n", F.count("*").over(own))
        # Each value's share counts once, however many cells have the value.
        fitted = fitted.withColumn(f"to_{name}", F.col("budget") * F.col(f"to_{name}")
                                   / F.sum(F.col(f"to_{name}") / F.col("_n")).over(everything)).drop("_n")
    # The fitting starts from a short written table and works on cells alone.
    fitted = stored(fitted.withColumn("weight", keep * F.col("n_tokens")), "mixing")
    for _ in range(rounds):
        for name in targets:
            now = F.sum("weight").over(Window.partitionBy(name))
            scaled = F.when(now > 0, F.col("weight") * F.col(f"to_{name}") / now).otherwise(0.0)
            fitted = fitted.withColumn("weight", F.least(scaled, F.col("n_tokens").cast("double")))
    return fitted.select(*cells.columns, "weight")


def mix(docs: DataFrame, targets: Mapping[str, float | Mapping[str, float]] = TARGETS, keep: float = KEEP,
        seed: int = 17) -> DataFrame:
    """``docs`` with ``topic``, ``n_tokens``, ``probability`` and ``selected``.

    Needs columns ``doc_id``, ``text``, ``source`` and ``lang``; columns of the four new
    names are replaced. The choice depends on id, text and seed only, so reruns agree and
    exact repeats share it. Documents without text weigh nothing and are always selected.
    """
    counted = docs.withColumn("topic", topic_of(F.coalesce("text", F.lit("")))).withColumn("n_tokens", word_count(F.col("text")))
    cells = stored(counted.groupBy(*MARGINALS).agg(F.sum("n_tokens").alias("n_tokens")), "mixing")
    rates = stored(rake(cells, targets, keep).select(
        *[F.col(c).alias(f"cell_{c}") for c in MARGINALS],
        F.when(F.col("n_tokens") > 0, F.col("weight") / F.col("n_tokens")).otherwise(1.0).alias("cell_rate")), "mixing")
    same = F.lit(True)
    for name in MARGINALS:
        same = same & F.col(name).eqNullSafe(F.col(f"cell_{name}"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / F.lit(float(2 ** 53))
    return (counted.join(rates, same, "left")
            .withColumn("probability", F.when(F.col("n_tokens") > 0, F.col("cell_rate")).otherwise(1.0))
            .withColumn("selected", draw < F.col("probability"))
            .drop("cell_rate", *[f"cell_{c}" for c in MARGINALS]))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Selection probability and decision of every document, with what it was counted under."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    return mix(docs).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected")
