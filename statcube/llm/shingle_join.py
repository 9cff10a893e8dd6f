"""Exact Jaccard join of documents on word shingles, by vertical partitioning.

The order of all shingle hashes is cut into fragments. Every document is cut along with
it, and a task sees one fragment of many documents, in packed arrays.

1. In each fragment, count per document the shingles that no other text has. Their sum
   over the fragments settles most documents: with a similarity of 0.8 or more to another
   text, at most a fifth of a document's shingles can be its own.
2. The remaining texts are few or truly alike. Their rarest shingles, a fifth and one
   more, tie together all texts that can be similar (prefix filter), which gives groups.
3. In each group, overlaps are counted fragment by fragment, summed for every pair and
   compared with the limit. Large groups are compared in blocks.

Texts of equal shingle sets are one class, compared once. Links between classes are
joined into components, so no list of all pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statcube.llm.blocks import least_reachable, pair_blocks
from statcube.llm.components import connected_components
from statcube.llm.corpus import read, stored
from statcube.llm.shingles import shingle_sets

# Least similarity, in hundredths: linked if 100 * intersection >= PERCENT * union.
PERCENT = 80

# Shingles that a task packs together, and texts in a block of a group.
PACKED = 1_000_000
BLOCK = 250

# Bytes of text whose shingles make up one fragment.
FRAGMENT_BYTES = 16_000_000

# Shingles of a group whose overlaps are counted at once.
FRAGMENT_COLUMNS = 2048

_PACKED_COLUMNS = "pack long, fragment int, doc_ids binary, sizes binary, keys binary, docs binary, counts binary, hashes binary"


def similar_documents(docs: DataFrame, percent: int = PERCENT, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id that links lead to).

    Null texts and those without words have no shingles and link with nothing. A null id
    gets its text's component, if a text of the same shingles has an id, but is not
    compared with other texts. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // FRAGMENT_BYTES)
    counted = stored(
        texts.mapInArrow(lambda batches: _cut(batches, fragments), _PACKED_COLUMNS)
        .groupBy("fragment").applyInArrow(_count_own, "pack long, doc_ids binary, sizes binary, keys binary, docs binary, own binary")
        .groupBy("pack").applyInArrow(_sum_own, "doc_id long, n_shingles long, key long, own long"), "shingle_join")

    classes = (counted.filter("n_shingles > 0").groupBy("key")
               .agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n"), F.max("own").alias("own")))
    possible = classes.filter((100 * F.col("own") <= (100 - percent) * F.col("n")) & F.col("node").isNotNull())
    compared = stored(texts.join(possible.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                      .mapInArrow(_shingles, "key long, shingles array<long>")
                      .join(possible.select("key", "node", "n"), "key").dropDuplicates(["key"]), "shingle_join")
    groups = connected_components(_ties(compared, percent)).withColumnRenamed("component", "group")
    links = (pair_blocks(compared.join(groups, "node"), ["group"], "node", BLOCK).groupBy("group", "left", "right")
             .applyInArrow(lambda group: _link(group, percent), "node long, root long"))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = classes.join(components, "node", "left").select("key", F.coalesce("component", "node").alias("component_id"))
    return (counted.join(found, "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids and shingle sets of about ``PACKED`` shingles at a time."""
    ids, sets, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(np.iinfo(np.int64).min if doc_id is None else doc_id)
            sets += shingle_sets([text.as_py()])
            size += len(sets[-1])
            if size >= PACKED:
                yield np.array(ids, np.int64), sets
                ids, sets, size = [], [], 0
    if ids:
        yield np.array(ids, np.int64), sets


def _key(shingles: np.ndarray) -> int:
    """The class of a shingle set, as a signed number."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def _cut(batches: Iterator[pa.RecordBatch], fragments: int) -> Iterator[pa.RecordBatch]:
    """Pack documents: a row with their ids, and one for each fragment with their shingles in it."""
    task = TaskContext.get().partitionId()
    for number, (ids, sets) in enumerate(_packs(batches)):
        pack = (task << 32) + number
        keys = np.array([_key(s) for s in sets], np.int64)
        # Of equal sets, one is enough.
        first = np.zeros(len(sets), bool)
        first[np.unique(keys, return_index=True)[1]] = True
        lengths = np.array([len(s) for s in sets], np.int64)
        sent = np.where(first, lengths, 0)
        hashes = np.concatenate([s for s, f in zip(sets, first) if f] or [np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(sets)), sent)
        fragment = ((hashes >> np.uint64(32)) % np.uint64(fragments)).astype(np.int64)
        order = np.argsort(fragment, kind="stable")
        ends = np.searchsorted(fragment[order], np.arange(fragments + 1))
        rows = [(pack, number % fragments, ids.tobytes(), np.where(first, lengths, -lengths).tobytes(), keys.tobytes(), None, None, None)]
        for f, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            if a < b:
                part = order[a:b]
                docs, counts = np.unique(owner[part], return_counts=True)
                # Half of a key tells classes apart, but another half in each fragment.
                half = (keys[docs].view(np.uint64) * np.uint64(2 * f + 1)) >> np.uint64(32)
                rows.append((pack, f, None, None, *(column.astype(np.uint32).tobytes() for column in (half, docs, counts, hashes[part]))))
        names = [c.split()[0] for c in _PACKED_COLUMNS.split(", ")]
        kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 6]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _count_own(fragment: pa.Table) -> pa.Table:
    """For each pack, how many shingles of this fragment each of its documents shares with no other class."""
    rows = fragment.to_pylist()
    parts = [(np.frombuffer(r["keys"], np.uint32), np.frombuffer(r["counts"], np.uint32), np.frombuffer(r["hashes"], np.uint32))
             for r in rows if r["hashes"] is not None]
    out = [(r["pack"], r["doc_ids"], r["sizes"], r["keys"], None, None) for r in rows if r["hashes"] is None]
    if parts:
        # Two classes with one shingle give two different pairs that begin alike.
        pairs = np.unique(np.concatenate([(h.astype(np.uint64) << np.uint64(32)) | np.repeat(k, c) for k, c, h in parts]))
        starts = (pairs >> np.uint64(32)).astype(np.uint32)
        single = np.ones(len(starts), bool)
        single[1:] &= starts[1:] != starts[:-1]
        single[:-1] &= starts[:-1] != starts[1:]
        alone = starts[single]
        packs = [(r["pack"], r["docs"]) for r in rows if r["hashes"] is not None]
        for (pack, docs), (keys, counts, hashes) in zip(packs, parts):
            at = np.minimum(np.searchsorted(alone, hashes), max(len(alone) - 1, 0))
            own = alone[at] == hashes if len(alone) else np.zeros(len(hashes), bool)
            per_doc = np.bincount(np.repeat(np.arange(len(counts)), counts), own, len(counts)).astype(np.uint32)
            out.append((pack, None, None, None, docs, per_doc.tobytes()))
    kinds = [pa.int64(), *[pa.binary()] * 5]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["pack", "doc_ids", "sizes", "keys", "docs", "own"])


def _sum_own(pack: pa.Table) -> pa.Table:
    """A row per document of a pack, with its own shingles summed over the fragments (null for a repeated set)."""
    rows = pack.to_pylist()
    docs = next(r for r in rows if r["doc_ids"] is not None)
    ids, sizes = np.frombuffer(docs["doc_ids"], np.int64), np.frombuffer(docs["sizes"], np.int64)
    own = np.zeros(len(ids), np.int64)
    for r in rows:
        if r["own"] is not None:
            own[np.frombuffer(r["docs"], np.uint32)] += np.frombuffer(r["own"], np.uint32)
    return pa.table({"doc_id": pa.array(ids, mask=ids == np.iinfo(np.int64).min), "n_shingles": np.abs(sizes),
                     "key": np.frombuffer(docs["keys"], np.int64), "own": pa.array(own, mask=sizes < 0)})


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([_key(s) for s in sets], pa.int64()),
                                          pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["key", "shingles"])


def _ties(compared: DataFrame, percent: int) -> DataFrame:
    """Links of each text to the smallest text with which it shares one of its rarest shingles."""
    each = compared.select("node", "n", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    own = Window.partitionBy("node")
    # Shingles of one text come first in the order of rarity and tie nothing.
    free = F.floor(F.col("n") * (100 - percent) / 100) + 1 - (F.col("n") - F.count("*").over(own))
    rare = (each.join(shared, "shingle").withColumn("free", free)
            .withColumn("place", F.row_number().over(own.orderBy("texts", "shingle"))).filter("place <= free")
            .select("node", "shingle"))
    least = rare.groupBy("shingle").agg(F.min("node").alias("least"))
    return rare.join(least, "shingle").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()


def _link(group: pa.Table, percent: int) -> pa.Table:
    """For each text with links in this pair of blocks, the smallest one that they lead to here."""
    node, n, side = (group.column(c).to_numpy() for c in ("node", "n", "side"))
    sets = [s.values.to_numpy() for s in group.column("shingles")]
    values, column, texts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # Shingles of one text add to no overlap; the others get new column numbers.
    numbers = np.cumsum(texts > 1) - 1
    keep = texts[column] > 1
    row, column = row[keep], numbers[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT_COLUMNS):
        a, b = np.searchsorted(column, [start, start + FRAGMENT_COLUMNS])
        has = np.zeros((len(sets), int(column[b - 1]) - start + 1), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        overlap += has @ has.T
    a, b = np.nonzero(100 * overlap.astype(np.int64) >= percent * (n[:, None] + n[None, :] - overlap.astype(np.int64)))
    linked = a != b
    if group.column("left")[0].as_py() != group.column("right")[0].as_py():
        linked &= side[a] != side[b]
    a, b = a[linked], b[linked]
    has = np.unique(a)
    return pa.table({"node": node[has], "root": least_reachable(node, a, b)[has]})


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents at a similarity of 0.8 or more."""
    return similar_documents(read(spark, folder, "documents"))
