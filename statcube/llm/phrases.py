"""Phrases of two to five words that stand together more often than chance has it.

Most sequences of words are rare, so they are first counted by hash: each batch of texts
sends how often it meets each bucket, and learns which buckets are frequent in all batches
together. A phrase in any other bucket is rare. The rest, a small share, is counted by its words.

Counts travel as packed arrays, one for each batch and range of buckets. So their size follows
that of the texts, and no task ever holds the vocabulary of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statcube.llm.corpus import read, stored

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN_LANGUAGE = "und"

# UTF-8 bytes of text in a batch.
BATCH_BYTES = 12_000_000

# Buckets whose counts are added up together.
TILE = 1 << 18

# A-Z in lower case, and every mark that ends a piece of text as a full stop.
_MARKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(46 if c in _MARKS else c + 32 if 65 <= c <= 90 else c for c in range(256))

# A batch has its distinct words by language, and its texts as their numbers from 1 (0 between pieces).
# For each language, it has the number of distinct and of all words.
_BATCHES = "batch long, codes binary, words binary, langs array<string>, n_distinct array<long>, n array<long>"
_CELLS = "tile long, batch long, cells binary"
_ENTRIES = "tile long, lang string, phrases binary, counts binary"
_TOTALS = "lang string, phrase string, a long"
_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(),
          "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}


def phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, lang_column: str = "lang",
            text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``n`` all words of the language. Of the ways to cut the phrase
    in two, ``l`` and ``r`` count the parts at the cut with the lowest ``score``:
    1000 * a * n / (l * r), rounded down. Phrases do not run across punctuation and line ends.
    One that only occurs as part of the same longer phrase is left out.

    Null texts are empty, and a null language is ``und``. Repeated rows count each time. Other
    columns of ``docs`` are not read. Without frequent phrases there are no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        F.col(text_column).cast("string").cast("binary").alias("text"))
    batch_bytes, tile = BATCH_BYTES, TILE
    batches = stored(texts.mapInArrow(lambda rows: _code_words(rows, batch_bytes), _BATCHES), "phrases/batches")
    sizes = batches.select(F.inline(F.arrays_zip("langs", "n"))).toDF("lang", "n").groupBy("lang").agg(F.sum("n").alias("n"))
    # For each length, so many buckets that their mean count is a third of a frequent phrase's.
    buckets = 3 * (sizes.agg(F.sum("n")).first()[0] or 0) // max(min_count, 1) + 1
    cells = batches.mapInArrow(lambda rows: _count_buckets(rows, buckets, tile, min_count), _CELLS)
    kept = cells.groupBy("tile").applyInArrow(lambda rows: _frequent_buckets(rows, tile, min_count), _CELLS)
    entries = batches.groupBy("batch").cogroup(kept.groupBy("batch")).applyInArrow(
        lambda batch, own: _count_phrases(batch, own, buckets, tile), _ENTRIES)
    totals = entries.groupBy("tile").applyInArrow(lambda rows: _add_up(rows, min_count), _TOTALS)
    return _best(stored(totals, "phrases/frequent"), sizes, top)


def _best(frequent: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """Score phrases at their weakest cut and keep the best of each language."""
    words = frequent.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).filter("size > 1")
    # A phrase as frequent as a longer one around it occurs nowhere else.
    within = words.filter("size > 2").select("lang", "a", F.explode(F.expr(
        "array(array_join(slice(words, 1, size - 1), ' '), array_join(slice(words, 2, size - 1), ' '))")).alias("phrase"))
    cuts = (words.join(within, ["lang", "phrase", "a"], "left_anti").withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
            .withColumn("left", F.expr("array_join(slice(words, 1, cut), ' ')"))
            .withColumn("right", F.expr("array_join(slice(words, cut + 1, size - cut), ' ')")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    # Products of three counts need more than 64 bits.
    score = F.expr("""(cast(a * 1000 as decimal(19, 0)) * cast(n as decimal(18, 0))) div
                      (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))""")
    scored = (cuts.join(sizes, "lang").groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
              .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Each part of a language first sends its own best ones, so that no task sorts them all.
    part = F.pmod(F.xxhash64("phrase"), F.lit(int(frequent.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    best = (scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .filter(F.col("rank") <= top))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return best.withColumn("rank", rank).filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _code_words(batches: Iterator[pa.RecordBatch], batch_bytes: int) -> Iterator[pa.RecordBatch]:
    task, number, held, size = TaskContext.get().partitionId() << 32, 0, {}, 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text = text.as_py()
            if text:
                held.setdefault(lang, []).append(text)
                size += len(text)
            if size >= batch_bytes:
                yield _coded_batch(task + number, held)
                number, held, size = number + 1, {}, 0
    if held:
        yield _coded_batch(task + number, held)


def _coded_batch(number: int, texts: dict[str, list[bytes]]) -> pa.RecordBatch:
    codes, words, n_distinct, n = [], [], [], []
    for lang, own in texts.items():
        parts = b".".join([*own, b""]).translate(_PLAIN).replace(b".", b" . ").split()
        code = dict.fromkeys(parts)
        del code[b"."]
        code = dict(zip(code, range(len(words) + 1, len(words) + len(code) + 1)))
        words += code
        code[b"."] = 0
        codes.append(np.fromiter(map(code.__getitem__, parts), np.int64, len(parts)))
        n_distinct.append(len(code) - 1)
        n.append(np.count_nonzero(codes[-1]))
    words = pa.compress(b" ".join(words), "zstd", asbytes=True)
    return _rows(_BATCHES, [(number, _packed(np.concatenate(codes)), words, list(texts), n_distinct, n)])


def _count_buckets(batches: Iterator[pa.RecordBatch], buckets: int, tile: int, most: int) -> Iterator[pa.RecordBatch]:
    """How often each batch meets each bucket. Higher counts than ``most`` tell no more than it does."""
    for batch in batches:
        for row in batch.to_pylist():
            for places in _places(row, buckets):
                used, counts = np.unique(places[places >= 0], return_counts=True)
                tiles, starts = np.unique(used // tile, return_index=True)
                yield _rows(_CELLS, [
                    (number, row["batch"], _packed(np.diff(used[start:end], prepend=number * tile), np.minimum(counts[start:end], most)))
                    for number, start, end in zip(tiles.tolist(), starts, [*starts[1:], len(used)])])


def _frequent_buckets(cells: pa.Table, tile: int, min_count: int) -> pa.Table:
    """For each batch, those of its buckets that all batches together meet often."""
    totals, found = np.zeros(tile, np.int64), []
    for packed in cells.column("cells"):
        steps, counts = _unpacked(packed.as_py(), 2)
        totals[np.cumsum(steps)] += counts
    for number, batch, packed in zip(*(cells.column(c) for c in ("tile", "batch", "cells"))):
        places = np.cumsum(_unpacked(packed.as_py(), 2)[0])
        places = places[totals[places] >= min_count]
        if len(places):
            found.append((number.as_py(), batch.as_py(), _packed(np.diff(places, prepend=0))))
    return pa.Table.from_batches([_rows(_CELLS, found)])


def _count_phrases(batch: pa.Table, kept: pa.Table, buckets: int, tile: int) -> pa.Table:
    """Count the phrases of a batch in frequent buckets. Their parts are in frequent buckets as well."""
    if not len(batch) or not len(kept):
        return pa.Table.from_batches([_rows(_ENTRIES, [])])
    row = batch.to_pylist()[0]
    codes, words, lang = _opened(row)
    frequent = np.sort(np.concatenate([k["tile"] * tile + np.cumsum(_unpacked(k["cells"])[0]) for k in kept.to_pylist()]))
    # Phrases of one word, by their numbers; the first one stands for the ends of pieces.
    texts = last = pa.array([b"", *words], pa.binary())
    lang, numbers, found = np.append(0, lang), None, []
    for places in _places(row, buckets):
        at = np.flatnonzero(places >= 0 if numbers is None else (numbers[:-1] >= 0) & (numbers[1:] >= 0))
        at = at[frequent[np.minimum(np.searchsorted(frequent, places[at]), len(frequent) - 1)] == places[at]]
        if not len(at):
            break
        keys = codes[at] if numbers is None else numbers[at] * len(texts) + numbers[at + 1]
        used, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        if numbers is None:
            texts, last, lang = texts.take(pa.array(used)), last.take(pa.array(used)), lang[used]
        else:
            first, second = np.divmod(used, len(texts))
            last, lang = last.take(pa.array(second)), lang[first]
            texts = pc.binary_join_element_wise(texts.take(pa.array(first)), last, b" ")
        numbers = np.full(len(places), -1)
        numbers[at] = inverse
        tiles = np.empty(len(used), np.int64)
        tiles[inverse] = places[at] // tile
        order = np.lexsort((tiles, lang))
        starts = np.flatnonzero(np.diff(tiles[order], prepend=-1) | np.diff(lang[order], prepend=-1))
        ends = np.append(starts[1:], len(order))
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), texts.take(pa.array(order)))
        found += [(tiles[order[start]], row["langs"][lang[order[start]]], pa.compress(joined.as_buffer(), "zstd", asbytes=True),
                   _packed(counts[order[start:end]])) for start, end, joined in zip(starts, ends, pc.binary_join(lists, b"\n"))]
    return pa.Table.from_batches([_rows(_ENTRIES, found)])


def _add_up(entries: pa.Table, min_count: int) -> pa.Table:
    """The frequent phrases of some buckets, with their count in all batches."""
    langs, texts, counts = [], [], []
    for row in entries.to_pylist():
        texts.append(pa.array(_plain(row["phrases"]).split(b"\n"), pa.binary()))
        langs.append(pa.repeat(row["lang"], len(texts[-1])))
        counts.append(pa.array(_unpacked(row["counts"])[0]))
    table = pa.table([pa.chunked_array(c) for c in (langs, texts, counts)], ["lang", "phrase", "n"])
    totals = table.group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
    totals = totals.filter(pc.field("n_sum") >= min_count)
    return pa.table({"lang": totals["lang"], "phrase": totals["phrase"].cast(pa.string()), "a": totals["n_sum"]})


def _places(row: dict, buckets: int) -> Iterator[np.ndarray]:
    """For phrases of one word, two words and so on, the bucket of the one at each place (-1: none)."""
    codes, words, lang = _opened(row)
    own = np.array([crc32(x.encode()) << 32 for x in row["langs"]], np.uint64)[lang]
    hashes = np.append(np.uint64(0), np.fromiter(map(crc32, words), np.uint64, len(words)) ^ own)[codes]
    mixed, whole = np.zeros(len(codes), np.uint64), np.ones(len(codes), bool)
    for n in range(min(LONGEST, len(codes))):
        mixed = mixed[:len(codes) - n] * np.uint64(0x9E3779B97F4A7C15) + hashes[n:]
        whole = whole[:len(codes) - n] & (codes[n:] > 0)
        high = ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32)
        yield np.where(whole, (high * np.uint64(buckets) >> np.uint64(32)).astype(np.int64) + n * buckets, -1)


def _opened(row: dict) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The codes of a batch, its distinct words, and for each of these the number of its language."""
    return _unpacked(row["codes"])[0], _plain(row["words"]).split(), np.repeat(np.arange(len(row["langs"])), row["n_distinct"])


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of numbers from 0 to 2**32 - 1 as compressed bytes, the lowest byte of all numbers first."""
    planes = np.stack(columns).astype("<u4").view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, columns: int = 1) -> np.ndarray:
    planes = np.frombuffer(_plain(packed), np.uint8).reshape(columns, 4, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[..., 0].astype(np.int64)


def _plain(packed: bytes) -> bytes:
    return pa.input_stream(pa.py_buffer(packed), "zstd").read()


def _rows(columns: str, rows: Sequence[tuple]) -> pa.RecordBatch:
    names, types = zip(*(c.split() for c in columns.split(", ")))
    values = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(v, _TYPES[t]) for v, t in zip(values, types)], names)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among all documents."""
    return phrases(read(spark, folder, "documents"))
