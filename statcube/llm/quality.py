"""A quality classifier learnt from positive and unlabelled documents.

Labelled good documents are trusted positives; other text of the corpus is
unlabelled and holds both kinds. With the share of good text (the class prior,
estimated from the labelled rows) the risk of a classifier on unlabelled text can be
written without negative examples:

    prior * loss(positive as good) + max(0, loss(unlabelled as bad) - prior * loss(positive as bad))

The second part estimates the loss on bad text. A true loss is never negative, so
the estimate is held at zero, which keeps the model from fitting the sample's noise.

The clamp and an inexact prior leave the scores of bad text too close to one half, so
a last step fits the score's slope and offset to labelled rows of both kinds. It
changes no document's rank.

The model is a logistic function of writing statistics: kinds of characters, word
lengths and repetition. They are computed over the whole text in any language. Ids,
labels, languages and sources are no inputs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.llm.corpus import read

# Documents of each kind (labelled, unlabelled) that the model is fitted on, about.
SAMPLE = 20_000

# Documents scored below this are rejected.
THRESHOLD = 0.3

STEPS = 1500
RATE = 0.05
DECAY = 1e-4

# Groups of UTF-8 bytes whose shares of a text are features.
BYTE_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\n\r",
               b".,;:'\"-()?", b"!", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))]
N_FEATURES = 2 * (len(BYTE_GROUPS) + 5)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: feature means and scales, weights, and the bias."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        z = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def text_features(texts: list[str | None]) -> np.ndarray:
    """A row of writing statistics for each text; null counts as empty, which gives zeros."""
    groups = np.zeros((256, len(BYTE_GROUPS)))
    for i, group in enumerate(BYTE_GROUPS):
        groups[list(group), i] = 1
    out = np.zeros((len(texts), len(BYTE_GROUPS) + 5))
    for row, text in zip(out, texts):
        raw = (text or "").encode("utf-8", "replace")
        words = raw.split()
        if not words:
            continue
        lines = raw.split(b"\n")
        row[:-5] = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ groups / len(raw)
        row[-5] = sum(map(eq, words, words[1:])) / len(words)
        row[-4] = np.log(len(raw) / len(words))
        row[-3] = np.log1p(len(set(words))) / np.log1p(len(words))
        row[-2] = len(set(lines)) / len(lines)
        row[-1] = np.log(len(words))
    # Square roots tell small shares apart, which matter for rare symbols.
    return np.hstack([out, np.sqrt(out)])


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk by gradient steps (Adam). Without examples the model answers the prior."""
    prior = min(max(prior, 0.01), 0.99)
    bias = float(np.log(prior / (1 - prior)))
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), bias, prior)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = (np.hstack([np.clip((x - mean) / scale, -8, 8), np.ones((len(x), 1))]) for x in (positive, unlabelled))
    w = np.zeros(N_FEATURES + 1)
    w[-1] = bias
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        at_p, at_u = 1 / (1 + np.exp(-p @ w)), 1 / (1 + np.exp(-u @ w))
        bad_risk = -np.log1p(-at_u + 1e-12).mean() + prior * np.log1p(-at_p + 1e-12).mean()
        of_bad = at_u @ u / len(u) - prior * (at_p @ p) / len(p)
        # Below zero, step back: the bad text's loss has been fitted too far.
        gradient = -prior * ((1 - at_p) @ p) / len(p) + of_bad if bad_risk >= 0 else -of_bad
        gradient = gradient + DECAY * w
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        w = w - RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]), prior)


def calibrated(model: QualityModel, features: np.ndarray, good: np.ndarray) -> QualityModel:
    """``model`` with the slope and offset that suit labelled examples best (Newton steps on their
    log loss, with a weak pull towards no change). Needs examples of both kinds."""
    if not good.any() or good.all():
        return model
    p = np.clip(model.score(features), 1e-9, 1 - 1e-9)
    x = np.column_stack([np.log(p / (1 - p)), np.ones(len(p))])
    start = np.array([1.0, 0.0])
    w = start.copy()
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        step = np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + np.eye(2), x.T @ (q - good) + (w - start))
        w = w - np.clip(step, -1, 1)
    slope = max(w[0], 0.1)
    return replace(model, weights=model.weights * slope, bias=float(model.bias * slope + w[1]))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def _drawn(keys: DataFrame, bound: int) -> Column:
    """A condition on ``row_key`` that about ``bound`` of the distinct ``keys`` meet, the same ones in every run."""
    return F.pmod("row_key", F.lit(1 << 50)) <= int((1 << 50) * min(1, bound / max(keys.count(), 1)))


def _features_of(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and ``quality`` of each row."""
    def each(batches):
        for batch in batches:
            yield pd.DataFrame({"features": list(text_features(batch["text"].tolist())), "quality": batch["quality"]})

    found = docs.select("text", "quality").mapInPandas(each, "features array<double>, quality int").toPandas()
    return np.stack(found["features"]) if len(found) else np.zeros((0, N_FEATURES)), found["quality"].to_numpy()


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on about ``sample`` labelled and as many unlabelled documents, none of them held out.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). Rows with a null label or id
    are left out; of a repeated id, one label counts (the greater). Of rows with equal id and text, one counts.
    """
    known = (labels.filter(~held_out() & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality")))
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key")).filter(~held_out())
    keys = texts.select("doc_id", "row_key").distinct()
    labelled = keys.join(known, "doc_id").select("row_key", "quality")
    # The sampled labels are bounded, so they go to the texts.
    chosen = texts.join(F.broadcast(labelled.filter(_drawn(labelled, sample))), "row_key")
    features, quality = _features_of(chosen.dropDuplicates(["row_key"]))
    others = texts.filter(_drawn(keys, sample)).dropDuplicates(["row_key"])
    unlabelled, _ = _features_of(others.withColumn("quality", F.lit(0)))
    model = fit(features[quality == 1], unlabelled, 0.5 if prior is None else prior)
    return calibrated(model, features, quality == 1)


def scorer(model: QualityModel) -> Callable[[Column], Column]:
    """A column function: whole text -> score between 0 and 1 (never null)."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_features(texts.tolist())))

    return score


def score_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with a ``quality_score`` column; every row is kept, and null or empty texts are scored too."""
    return docs.withColumn("quality_score", scorer(train(docs, labels, sample))("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision of every document, and whether it was held out from training."""
    scored = score_documents(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
