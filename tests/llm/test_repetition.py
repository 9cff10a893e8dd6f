"""Shared lines, phrases and runs against brute force, on small texts made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from statcube.llm import corpus, lines, phrases, repeats

SPACES = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def kept_by_brute_force(rows, min_documents=3):
    """Text of each row without the lines that a document with a larger id holds."""
    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(lower(line).strip(SPACES)) >= 20:
                held[lower(line).strip(SPACES)].add(-1 if i is None else i)
    def stays(i, line):
        owners = held.get(lower(line).strip(SPACES), ())
        return len(owners) < min_documents or (-1 if i is None else i) == max(owners)
    return sorted((-1 if i is None else i, "\n".join(line for line in (text or "").split("\n") if stays(i, line))) for i, text in rows)


def dedup(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in rows], "doc_id long, text string, hash string, keep int").repartition(3)
    return lines.with_kept_lines(docs, lines.repeated_lines(docs)).collect()


@pytest.mark.parametrize("frequent", [1000, 3])
def test_lines_of_several_documents_stay_in_the_last_one(spark, monkeypatch, frequent):
    # With a share of a third, most shared lines take the way of frequent ones.
    monkeypatch.setattr(lines, "FREQUENT", frequent)
    rng = random.Random(3)
    shared = [f"Shared line number {i} é" for i in range(12)] + ["Short", "", " ", "SHARED LINE NUMBER 1 é\r", "\tshared line number 2 é", "Shared line number 3 É"]
    rows = [(i, "\n".join(rng.choice(shared[:1 + i % 18]) for _ in range(rng.randint(0, 9)))) for i in range(60)]
    rows += [(60, None), (61, "\n\n"), (62, "\n".join(f"Line {j} of a long text" if j % 70 else shared[0] for j in range(300))), rows[5], rows[5]]
    rows += [(None, "\n".join(shared)), (None, f"Another text\n{shared[0]}"), (7, f"Another text of one id\n{shared[0]}")]
    got = dedup(spark, rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in got) == kept_by_brute_force(rows)
    assert all(r.n_lines - r.n_dropped == (len(r.text.split("\n")) if r.n_lines > r.n_dropped else 0) for r in got)


def test_no_lines(spark):
    assert dedup(spark, []) == []


def phrases_by_brute_force(rows, min_count, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        text = lower(text or "")
        for mark in ".,;:!?\n\x0b\x0c\r":
            text = text.replace(mark, "\n")
        for piece in text.split("\n"):
            words = [w for w in piece.replace("\t", " ").split(" ") if w]
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    inside = {(lang, words[i:j]) for (lang, words), a in frequent.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
              if j - i < len(words) and a >= counts[lang, words[i:j]]}
    found = defaultdict(list)
    for (lang, words), a in frequent.items():
        if (lang, words) not in inside:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * sizes[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score) for lang, rows in found.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)}


@pytest.mark.parametrize("batch,tile", [(phrases.BATCH_BYTES, phrases.TILE), (3000, 4)])
def test_phrases(spark, monkeypatch, batch, tile):
    # Small batches and tiles, so that there are many of both.
    monkeypatch.setattr(phrases, "BATCH_BYTES", batch)
    monkeypatch.setattr(phrases, "TILE", tile)
    rng = random.Random(6)
    stock = ["of the", "The", "a b c d e f", "é", "É", "new york", "york", "x.", ", y", "z\n", "\t", " q", "in spite of"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choice(stock) for _ in range(rng.randint(0, 40)))) for _ in range(300)]
    rows += [("en", None), ("fr", ""), rows[0], rows[0]]
    docs = spark.createDataFrame([(lang, text, 1, "n") for lang, text in rows], "lang string, text string, id int, first string").repartition(2)
    got = phrases.phrases(docs, min_count=8, top=30).collect()
    assert len(got) == 90 and {tuple(r) for r in got} == phrases_by_brute_force(rows, 8, 30)


def test_rare_phrases_of_frequent_words_take_no_rows(spark, monkeypatch):
    written = []
    def stored(df, name, *compression):
        written.append(corpus.stored(df, name, *compression))
        return written[-1]
    monkeypatch.setattr(phrases, "stored", stored)
    rng = random.Random(8)
    # Made up: each of 100 words comes up some 60 times, few pairs more than twice.
    docs = spark.createDataFrame([("en", " ".join(f"w{rng.randrange(100)}" for _ in range(60))) for _ in range(100)], "lang string, text string")
    assert phrases.phrases(docs.coalesce(1), min_count=20).count() == 0
    assert sum(df.count() for df in written) < 200


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "one two"), (None, None)], "lang string, text string")
    assert phrases.phrases(docs).count() == 0 and phrases.phrases(docs.filter("false")).count() == 0


def runs_by_brute_force(words, min_words, min_periods):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(min_words, min_periods * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_words():
    rng = random.Random(1)
    for _ in range(500):
        texts = [[rng.randrange(rng.choice((1, 2, 3))) for _ in range(rng.choice((0, 1, 5, 20, 60)))] for _ in range(rng.randint(1, 5))]
        ends = np.cumsum([len(t) for t in texts])
        for limits in ((6, 4), (2, 2)):
            want = [(s + end - len(t), n, p) for t, end in zip(texts, ends.tolist()) for s, n, p in runs_by_brute_force(t, *limits)]
            got = repeats.runs(np.array([w for t in texts for w in t], np.int64), ends, *limits)
            assert list(zip(*(c.tolist() for c in got))) == want


def test_documents_with_runs(spark):
    texts = {0: "so " * 9 + "it goes", 1: None, 2: "", 3: " \n", 4: "one two three", 5: "a  b\n" * 4 + "a c c c", 6: "word " * 100_000, 7: "  " * 6}
    docs = spark.createDataFrame([*texts.items(), (None, texts[5]), (5, texts[5])], "doc_id long, text string").selectExpr("*", "1 as runs")
    got = repeats.find_runs(docs.repartition(3)).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        words = (texts[5 if r.doc_id is None else r.doc_id] or "").encode().split()
        want = [(0, 100_000, 1)] if r.doc_id == 6 else runs_by_brute_force(words, 6, 4)
        assert [tuple(run) for run in r.runs] == want
        dropped = {i for s, n, p in want for i in range(s + p, s + n)}
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert repeats.find_runs(docs.filter("false")).count() == 0
