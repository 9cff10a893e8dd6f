"""Finding benchmark passages in documents, up to a budget of errors.

A test item that occurs with at most ``k`` edits has at least one of ``k + 1`` equal
pieces unchanged (pigeonhole principle). The pieces of all items are searched for in one
pass over each text. Around each hit, Myers' bit-parallel algorithm gives the edit
distance between item and text exactly.

Items of a few words, such as short questions, count only if they are there exactly and
as whole words. They are marked, since anyone may write them.

Case of A-Z and the kind and number of white-space characters make no difference.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from statcube.llm.corpus import read, stored

# Edits that an item may have, as a share of its characters.
ERROR_SHARE = 0.08

# Items shorter than this are searched for without edits.
MIN_CHARS = 40

# Letters before this one are of scripts that put spaces between words.
UNSPACED = "\u2e80"

# Characters of items searched for in one pass, which bounds the search automaton to about 200 MB.
PASS_CHARS = 2_000_000


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


class PassageFinder:
    """Searches texts for items: (id, normalised text) pairs."""

    def __init__(self, items: list[tuple[object, str]], error_share: float = ERROR_SHARE):
        import ahocorasick

        self._items = [(name, text, int(len(text) * error_share) if len(text) >= MIN_CHARS else 0, _letters(text)) for name, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text, errors, _) in enumerate(self._items):
            cuts = [len(text) * j // (errors + 1) for j in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((i, b))
        self._search = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._search.add_word(piece, places)
        self._search.make_automaton()

    def find(self, text: str | None) -> dict[object, tuple[int, int]]:
        """Item id -> its fewest edits, and where that passage ends in the normalised text."""
        text = normalised(text)
        found: dict[object, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        if not self._items:
            return found
        for end, places in self._search.iter(text):
            for i, piece_end in places:
                start = end + 1 - piece_end
                name, item, errors, letters = self._items[i]
                if (i, start) in tried or found.get(name, (1,))[0] == 0:
                    continue
                tried.add((i, start))
                if len(item) < MIN_CHARS:
                    if not (_joined(text[max(0, start - 1):start + 1]) or _joined(text[end:end + 2])):
                        found[name] = (0, start + len(item))
                    continue
                if start >= 0 and text.startswith(item, start):
                    found[name] = (0, start + len(item))
                    continue
                from_ = max(0, start - errors)
                best, at = _distance(letters, len(item), text[from_:start + len(item) + errors])
                if best <= errors:
                    found[name] = min(found.get(name, (best, from_ + at)), (best, from_ + at))
        return found


def _joined(pair: str) -> bool:
    """Whether two characters belong to one word."""
    return len(pair) == 2 and pair.isalnum() and max(pair) < UNSPACED


def _letters(pattern: str) -> dict[str, int]:
    """For each character, the places where the pattern has it, as bits."""
    letters: dict[str, int] = {}
    for i, c in enumerate(pattern):
        letters[c] = letters.get(c, 0) | 1 << i
    return letters


def _distance(letters: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Fewest edits between the pattern and any part of ``text``, and where that part ends."""
    full, last = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score = full, 0, length
    best, at = length, 0
    for i, c in enumerate(text, 1):
        equal = letters.get(c, 0)
        down = equal | minus
        diagonal = (((equal & plus) + plus) ^ plus) | equal
        up_plus = minus | (full & ~(diagonal | plus))
        up_minus = plus & diagonal
        score += bool(up_plus & last) - bool(up_minus & last)
        up_plus, up_minus = up_plus << 1 & full, up_minus << 1 & full
        plus = up_minus | (full & ~(down | up_plus))
        minus = up_plus & down
        if score < best:
            best, at = score, i
    return best, at


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The benchmark's items in parts of bounded size, one at a time."""
    items = benchmark.select("item_id", "text").filter(F.length("text") > 0)
    parts = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / PASS_CHARS)
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield [(row.item_id, text) for row in rows if (text := normalised(row.text))]


def find_passages(texts: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """Every item found in every row of ``texts`` (``key``, ``text``): ``key``, ``item_id``, ``edits``, ``passage_end``, ``short``.

    ``short`` marks items under ``MIN_CHARS``, found without edits as whole words. Null and empty
    items are not searched for; null and empty texts hold none. Large benchmarks take several passes over the texts.
    """
    key, item = texts.schema["key"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"key {key}, item_id {item}, edits int, passage_end long, short boolean"
    kind = to_arrow_type(benchmark.schema["item_id"].dataType)
    result = texts.sparkSession.createDataFrame([], schema)
    for items in _passes(benchmark):
        result = result.unionByName(stored(texts.select("key", "text").mapInArrow(_searcher(items, error_share, kind), schema),
                                           "decontamination"))
    return result


def _searcher(items: list[tuple[object, str]], error_share: float, kind: pa.DataType) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(items, error_share)
        short = {name for name, text in items if len(text) < MIN_CHARS}
        for batch in batches:
            rows = [(i, name, edits, end) for i, text in enumerate(batch.column("text"))
                    for name, (edits, end) in finder.find(text.as_py()).items()]
            if rows:
                at, names, edits, ends = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(at)), pa.array(names, kind), pa.array(edits, pa.int32()),
                                                  pa.array(ends, pa.int64()), pa.array([name in short for name in names])],
                                                 ["key", "item_id", "edits", "passage_end", "short"])

    return search


def without_passages(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """``docs`` without the rows whose ``text`` holds a benchmark item. Short items do not count."""
    key = F.xxhash64(F.col("text"))
    found = find_passages(docs.select(key.alias("key"), "text"), benchmark, error_share).filter("not short").select("key").distinct()
    return docs.join(found, key == found["key"], "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its edits and where it ends."""
    docs = read(spark, folder, "documents").select(F.col("doc_id").alias("key"), "text")
    return find_passages(docs, read(spark, folder, "benchmark")).withColumnRenamed("key", "doc_id")
