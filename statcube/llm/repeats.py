"""Stretches of a text that repeat the same words over and over, and texts without them.

A run is a stretch of consecutive words with a smallest period q: words q apart are the
same, and neither neighbour of the stretch carries that on. Runs are found in the suffix
array of a batch of texts:

1. Suffixes are sorted by their first 1, 2, 4, ... words. The order of every round is kept:
   two places with the same rank begin with the same words.
2. The border between two neighbours of the array is as deep as their common prefix, and
   splits the interval of all suffixes that share this prefix in two. For each suffix i of the
   smaller part, the one at i + depth or i - depth lies in the larger part if, and only if, a
   square (the same words twice) stands there that cannot move to the right.
3. Such squares are moved to the left as far as they go. That gives whole runs.

Intervals are pairs of places in arrays; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Least number of words in a run, and of its periods.
MIN_WORDS = 6
MIN_PERIODS = 4

# Bytes of text sorted together. A longer text is a batch of its own.
BATCH_BYTES = 3_000_000

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS, id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``runs`` and ``collapsed``.

    ``runs`` lists the runs of at least ``min_words`` words and ``min_periods`` periods (2 or
    more) by start and period, with ``start``, ``length`` and ``period`` in words. ``collapsed`` is
    the text's words with a space between them, without those that follow the first period of
    a run. Words stand between ASCII white space, and case matters.

    Null and empty texts have no runs and an empty ``collapsed``. Null ids and repeated rows
    are kept. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").cast("binary").alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Whole texts of about the same total size.
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            cuts = np.flatnonzero(np.diff(ends // BATCH_BYTES, prepend=0))
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                if start < end:
                    part = batch.slice(start, end - start)
                    found = _searched(part.column("text").to_pylist(), min_words, min_periods)
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found], ["doc_id", "runs", "collapsed"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _searched(texts: list[bytes | None], min_words: int, min_periods: int) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each text."""
    split = [(text or b"").split() for text in texts]
    known: dict[bytes, int] = {}
    for words in split:
        known.update(dict.fromkeys(words))
    known = dict(zip(known, range(len(known))))
    ends = np.cumsum([len(words) for words in split])
    codes = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64, ends[-1])
    start, length, period = runs(codes, ends, min_words, min_periods)
    owner = np.searchsorted(ends, start, "right")
    # How many runs repeat each word.
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change) == 0
    for i in np.unique(owner):
        split[i] = list(compress(split[i], kept[ends[i] - len(split[i]):ends[i]]))
    local = start - np.append(0, ends)[owner]
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
                                     pa.StructArray.from_arrays([pa.array(c) for c in (local, length, period)], fields=list(_RUN)))
    return lists, pa.array([b" ".join(words) for words in split], pa.binary()).cast(pa.string())


def runs(words: np.ndarray, ends: np.ndarray, min_words: int = MIN_WORDS,
         min_periods: int = MIN_PERIODS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in texts that lie one after another in ``words`` and stop at ``ends``."""
    lengths = np.diff(ends, prepend=0)
    texts = np.repeat(np.arange(len(ends)), lengths)
    # Words of different texts differ, so no prefix is shared between texts.
    order, ranks, split = _suffixes(texts * (int(words.max(initial=0)) + 1) + words, np.repeat(ends, lengths))
    depth = _depths(order, ranks, split)
    border, left, right = _intervals(depth, min_periods)
    place = np.empty(len(order) + 1, np.int64)
    place[order] = np.arange(len(order))
    place[-1] = -1

    # The smaller part of each interval, one entry for each suffix in it.
    small_left = border - left <= right - border
    first, size = np.where(small_left, left, border), np.minimum(border - left, right - border)
    each = np.repeat(np.arange(len(border)), size)
    suffix = order[np.arange(len(each)) + np.repeat(first - np.cumsum(size) + size, size)]
    step = depth[border][each]
    low, high = np.where(small_left, border, left)[each], np.where(small_left, right, border)[each]
    squares, periods = [], []
    for at, square in ((suffix + step, suffix), (suffix - step, suffix - step)):
        partner = place[np.clip(at, -1, len(order))]
        found = (at >= 0) & (partner >= low) & (partner < high)
        squares.append(square[found])
        periods.append(step[found])
    square, period = np.concatenate(squares), np.concatenate(periods)

    # As long as the word before a square equals its last one, the square can move to the left.
    start, lowest = square.copy(), np.append(0, ends)[texts[square]]
    for level in reversed(range(len(ranks))):
        before = start - (1 << level)
        same = (before >= lowest) & (ranks[level][before] == ranks[level][before + period])
        start[same] = before[same]
    length = square + 2 * period - start
    long = length >= np.maximum(min_words, min_periods * period)
    start, length, period = start[long], length[long], period[long]
    # A run of period q also has the periods 2q, 3q, ...: the smallest counts.
    sort = np.lexsort((period, length, start))
    start, length, period = start[sort], length[sort], period[sort]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    sort = np.lexsort((period, start))
    return start[sort], length[sort], period[sort]


def _suffixes(keys: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The suffix array; for each k, the rank of every place by its first 2**k words; and for each
    place of the array, the first k that tells its suffix from the one before."""
    count = len(keys)
    order = np.argsort(keys)
    new = np.append(True, keys[order][1:] != keys[order][:-1])[:count]
    split = np.where(new, 0, -1).astype(np.int8)
    rank = np.full(count + 1, -1, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(count), 0))
    ranks, level = [], 0
    while True:
        # Places in groups of at least two equal prefixes.
        open_places = np.flatnonzero(~(new & np.append(new[1:], True)[:count]))
        if not len(open_places):
            return order, ranks, split
        ranks.append(rank.copy())
        here = order[open_places]
        after = here + (1 << level)
        level += 1
        key = rank[here].astype(np.int64) * (count + 1) + np.where(after < ends[here], rank[np.minimum(after, count)] + 1, 0)
        sort = np.argsort(key)
        here, key = here[sort], key[sort]
        order[open_places] = here
        first = np.append(True, key[1:] != key[:-1])
        fresh = open_places[first & ~new[open_places]]
        new[fresh] = True
        split[fresh] = level
        rank[here] = np.maximum.accumulate(np.where(first, open_places, 0))


def _depths(order: np.ndarray, ranks: list[np.ndarray], split: np.ndarray) -> np.ndarray:
    """How many words each suffix of the array shares with the one before; -1 at both ends of the array."""
    depth = np.where(split > 0, 1 << np.maximum(split.astype(np.int64) - 1, 0), 0)
    for level in reversed(range(len(ranks))):
        at = np.flatnonzero(split > level + 1)
        same = ranks[level][order[at - 1] + depth[at]] == ranks[level][order[at] + depth[at]]
        depth[at[same]] += 1 << level
    return np.concatenate([[-1], depth[1:], [-1]])


def _intervals(depth: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Borders of a depth of 1 or more, with the interval (first place, place after the last) that each
    splits. Borders of one depth split an interval from left to right. Those of fewer than ``least`` places are left out."""
    places = np.arange(len(depth))
    left, right = places - 1, places + 1
    border = np.flatnonzero(depth > 0)
    for pointer, ends_at in ((left, np.less_equal), (right, np.less)):
        moving = border
        while len(moving):
            moving = moving[~ends_at(depth[pointer[moving]], depth[moving])]
            pointer[moving] = pointer[pointer[moving]]
    wide = right[border] - left[border] >= least
    border = border[wide]
    return border, left[border], right[border]
