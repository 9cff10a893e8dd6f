"""Near-duplicate embeddings: sign hashes find them, exact cosines decide.

Random hyperplanes give each vector a bit: the side it lies on. Vectors of a small angle
agree in most bits, so they meet in a bucket of equal bits in at least one of several
tables. Within a bucket all pairs are compared by exact cosine in double precision.

At a cosine of 0.93, the tables miss about one pair in 200; closer pairs are missed less.
Many more vectors want more bits, which keep buckets small, and then more tables.
Equal vectors are compared once and counted with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.llm.blocks import least_reachable, pair_blocks
from statcube.llm.components import connected_components
from statcube.llm.corpus import read, stored

MIN_COSINE = 0.93
TABLES = 12
BITS = 8
BLOCK = 1500


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES, bits: int = BITS,
                 id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Only vectors of one label and one length are compared. Vectors that are null, zero or
    hold a null, NaN or infinite number, and those without a label, link with nothing:
    they are components of their own. ``kept`` marks the smallest id of each component.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & sound & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))

    same = ["label", "vector"]
    classes = stored(rows.filter("vector is not null").groupBy(*same)
                     .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "near_vectors")
    hashed = classes.mapInArrow(lambda batches: _hash(batches, tables, bits),
                                "node long, copies long, label string, vector binary, codes array<int>, "
                                "`table` int, code int")
    bucket = ["label", "table", "code"]
    found = stored(pair_blocks(hashed, bucket, "node", BLOCK).groupBy(*bucket, "left", "right").applyInArrow(
        lambda group: _compare(group, min_cosine), "node long, n_links long, root long"), "near_vectors")
    links = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    judged = stored(classes.join(links, "node", "left").join(components, "node", "left").select(
        *same, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "near_vectors")
    return (rows.join(judged, same, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _hash(batches: Iterator[pa.RecordBatch], tables: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Each vector once for every table, with the codes of all tables."""
    planes: dict[int, np.ndarray] = {}
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        codes = np.zeros((len(vectors), tables), np.int32)
        for i, vector in enumerate(vectors):
            n = len(vector)
            if n not in planes:
                planes[n] = np.random.default_rng(n).standard_normal((n, tables * bits))
            signs = (np.array(vector) @ planes[n] > 0).reshape(tables, bits)
            codes[i] = signs @ (1 << np.arange(bits))
        raw = [np.array(v, "<f8").tobytes() for v in vectors]
        # The length belongs to the bucket too: vectors of different lengths have no cosine.
        labels = [f"{label}/{len(v)}" for label, v in zip(batch.column("label").to_pylist(), vectors)]
        for t in range(tables):
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("copies"), pa.array(labels), pa.array(raw, pa.binary()),
                 pa.array(list(codes), pa.list_(pa.int32())), pa.array(np.full(len(raw), t, np.int32)),
                 pa.array(codes[:, t])],
                ["node", "copies", "label", "vector", "codes", "table", "code"])


def _compare(group: pa.Table, min_cosine: float) -> pa.Table:
    """For each vector with links in this pair of blocks: how many, and the smallest id that they lead to here."""
    side = group.column("side").to_numpy()
    node, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
    table = group.column("table")[0].as_py()
    codes = np.stack(group.column("codes").to_pylist())
    vectors = np.stack([np.frombuffer(v, "<f8") for v in group.column("vector").to_pylist()])
    # Scaling by the largest number first keeps squares of very large or small numbers finite.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = np.nonzero(vectors @ vectors.T >= min_cosine)
    # A pair that met in an earlier table was counted there.
    counts = (a != b) & ~(codes[a, :table] == codes[b, :table]).any(1)
    if group.column("left")[0].as_py() != group.column("right")[0].as_py():
        counts &= side[a] != side[b]
    a, b = a[counts], b[counts]
    root = least_reachable(node, a, b)
    has = np.unique(a)
    n_links = np.bincount(a, copies[b], len(node)).astype(np.int64)
    return pa.table({"node": node[has], "n_links": n_links[has], "root": root[has]})


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.93 or more."""
    return link_vectors(read(spark, folder, "embeddings"))
