"""Corpus operators against brute force, on small texts made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from statcube.llm import (blocks, components, decontamination, licences, mixing, near_vectors, quality, sharding, shingle_join,
                          token_counts, token_files, tokenizing, url_filter)

DOCS = "doc_id long, text string, lang string, source string, n_tokens string, key int"


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    item = " ".join(words(3, 12))
    return {0: " ".join(base), 1: " ".join(near), 2: " ".join(base), 3: None, 4: "", 5: "  \n", 6: "One two",
            7: "one TWO", 8: " ".join(words(2, 40_000)), 9: f"Intro text. {item.upper()} and more", 10: "x\ty\u00a0 z\n\n<|endoftext|> é",
            11: "Released under the  MIT\nLicense.", 12: "🙂" * 50}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Includes a row without an id, a repeated row, and columns named like those that operators add."""
    rows = [(i, t, "en" if i % 2 else None, "a", "old", 1) for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "One two", None, None, None, None), rows[6]], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("false")


def test_token_counts_match_the_library_and_the_cache_is_reused(spark, docs, nothing, texts, tmp_path):
    path, cache = tokenizing.tokenizer_path("byte_bpe_50k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    for _ in range(2):
        got = token_counts.count_tokens(docs, path, cache).collect()
        assert len(got) == len(texts) + 2
        for r in got:
            text = texts[r.doc_id] if r.doc_id is not None else "One two"
            n = len(library.encode(text or "", add_special_tokens=False).ids)
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((text or "").encode()), n, n > 1024)
        # Null and empty are one content, as are repeated texts.
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts.values()})
    assert token_counts.count_tokens(nothing, path, cache).count() == 0


def test_pieces_encode_like_whole_texts():
    marks = ["a", "É", "e\u0301", "Σ", " ", "  ", "\n", "\t", "\u00a0", "\x1c", "\u2003", "!", "'s", "12", "<|endoftext|>", "漢", "🙂"]
    rng = random.Random(5)
    samples = ["".join(rng.choice(marks) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = tokenizing.tokenizer_path(name)
        library = Tokenizer.from_file(path)
        encode = tokenizing.TextEncoder(tokenizing.read_tokenizer(path), tuple)
        for text, pieces in zip(samples, encode(samples)):
            assert [i for p in pieces for i in p] == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_round_trip(spark, docs, nothing, texts, tmp_path):
    path = tokenizing.tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, path, str(tmp_path / "corpus"))
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "corpus")).collect(), key=lambda r: r.start)
    rows = sorted([(-1, "One two"), (6, "One two"), *texts.items()], key=lambda r: r[0])
    assert [r.doc_id for r in got] == [None if i < 0 else i for i, _ in rows]
    start = 0
    for r, (_, text) in zip(got, rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_token_files(nothing, path, str(tmp_path / "empty"))
    assert token_files.read_token_files(spark, str(tmp_path / "empty")).count() == 0


def test_shingle_join(docs, nothing):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert {(0, 116, 0), (1, 116, 0), (2, 116, 0), (3, 0, 3), (4, 0, 4), (5, 0, 5), (6, 1, 6), (7, 1, 6), (None, 1, 6)} <= got
    assert shingle_join.similar_documents(nothing).count() == 0


def test_shingle_join_equals_brute_force_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 7)
    rng, base, rows = random.Random(8), words(9, 60), []
    for i in range(60):
        own = list(base) if i % 3 else words(i // 9, 60)
        for _ in range(rng.randint(0, 3)):
            own[rng.randrange(60)] = f"new{rng.randrange(40)}"
        rows.append((i, " ".join(own)))
    sets = [{tuple(w[j:j + 5]) for j in range(56)} for w in (t.split() for _, t in rows)]
    least = list(range(60))
    for _ in range(60):
        for a in range(60):
            for b in range(60):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(least))


def test_components_of_a_long_chain(spark):
    chain = list(range(40))
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (50, 51), (51, 51), (60, 60)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(40)}, 50: 50, 51: 50}


def test_vectors(spark):
    rng = np.random.default_rng(2)
    one = rng.standard_normal(8)
    rows = [(0, one, 1), (1, one * 3, 1), (2, one + 0.01, 1), (3, one, 2), (4, -one, 1), (5, np.zeros(8), 1), (6, one, None), (7, one, 1)]
    rows = [(i, v.tolist(), label) for i, v, label in rows]
    rows += [(8, None, 1), (9, [None] * 8, 1), (10, [float("nan")] * 8, 1), (11, [1.0], 1), (12, [float("inf"), 1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.link_vectors(vectors).collect()}
    assert got == {i: (3, 0, i == 0) if i in (0, 1, 2, 7) else (0, i, True) for i in range(13)}
    assert near_vectors.link_vectors(vectors.filter("false")).count() == 0


def test_decontamination(spark, docs, nothing):
    item = " ".join(words(3, 12))
    edited = item[:10] + "X" + item[12:30] + "yz" + item[30:]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short"), (4, edited)], "item_id long, text string")
    found = decontamination.find_passages(docs.select(F.col("doc_id").alias("key"), "text"), benchmark).collect()
    assert {(r.key, r.item_id, r.edits > 0) for r in found} == {(9, 1, False), (9, 4, True)}
    kept = decontamination.without_passages(docs, benchmark)
    assert kept.count() == docs.count() - 1 and kept.columns == docs.columns
    assert decontamination.without_passages(nothing, benchmark).count() == 0
    assert decontamination.without_passages(docs, benchmark.filter("false")).count() == docs.count()


def test_edit_distance_equals_the_plain_table():
    rng = random.Random(4)
    for _ in range(500):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(low, 14))) for low in (1, 0))
        row = [*range(len(a) + 1)]
        best = row[-1]
        for c in b:
            new = [0]
            for i, x in enumerate(a, 1):
                new.append(min(new[-1] + 1, row[i] + 1, row[i - 1] + (x != c)))
            row, best = new, min(best, new[-1])
        assert decontamination._distance(decontamination._letters(a), len(a), b)[0] == best


def test_licences(docs, nothing):
    assert [(r.doc_id, r.licence) for r in licences.find_notices(docs).collect()] == [(11, "MIT")]
    assert licences.find_notices(nothing).count() == 0
    finder = licences.NoticeFinder(licences.TEMPLATES)
    for name, template in licences.TEMPLATES.items():
        for before in range(0, 90, 7):
            text = " ".join([*words(before, before), template, *words(1, 50)])
            assert finder.find([text])[0].get(name) == 1.0, (name, before)


def test_shards_fit_and_hold_every_row(docs, nothing):
    got = sharding.assign_shards(docs, limit=600).collect()
    assert len(got) == docs.count()
    for shard in {r.shard for r in got}:
        rows = [r for r in got if r.shard == shard]
        assert sum(r.n_bytes for r in rows) == rows[0].shard_bytes and len(rows) == rows[0].shard_docs
        assert rows[0].shard_bytes <= 600 or len({r.hash for r in rows}) == 1
    assert {r.shard for r in sharding.assign_shards(docs, limit=10 ** 9).collect()} == {""}
    assert sharding.assign_shards(nothing).count() == 0


def test_written_shards_read_back(spark, docs, tmp_path):
    sharding.write_shards(docs, str(tmp_path / "shards"), limit=600)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(repr, back.select(docs.columns).collect())) == sorted(map(repr, docs.collect()))


def test_raking_meets_the_targets(spark):
    cells = spark.createDataFrame([(s, v, "t", 1000 * (1 + i)) for i, (s, v) in enumerate(
        [("a", "x"), ("a", None), ("b", "x"), ("b", None)])], "source string, lang string, topic string, n_tokens long")
    got = mixing.rake(cells, {"source": {"a": 1.0, "b": 1.0}, "lang": 0.5}, keep=0.4).toPandas()
    assert got.weight.sum() == pytest.approx(4000, rel=1e-3)
    assert got[got.source == "a"].weight.sum() == pytest.approx(2000, rel=1e-2)
    share = 4000 * 4000 ** 0.5 / (4000 ** 0.5 + 6000 ** 0.5)
    assert got[got.lang == "x"].weight.sum() == pytest.approx(share, rel=1e-2)


def test_mixture_keeps_rows_and_columns(docs, nothing):
    got = mixing.mix(docs)
    assert got.count() == docs.count() and set(docs.columns) <= set(got.columns)
    assert got.filter("probability is null or probability < 0 or probability > 1 or selected is null").count() == 0
    assert mixing.mix(nothing).count() == 0


def test_quality_on_held_out_documents(spark):
    rows = [(i, " ".join(words(i, 80)) if i % 4 else "BUY!! " * 60) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = quality.score_documents(docs, labels).withColumn("held", quality.held_out()).collect()
    assert len(got) == 402 and all(0 <= r.quality_score <= 1 for r in got)
    held = [r for r in got if r.held and r.doc_id < 400]
    assert held and all((r.quality_score >= quality.THRESHOLD) == (r.doc_id % 4 > 0) for r in held)
    assert quality.score_documents(docs, labels.filter("false")).count() == 402


def test_url_rules_and_templates(spark):
    urls = ["http://A.Example.NET/en/1?x#y", "https://example.net/de/", "http://shop.example.com/de/2", "x://org/fr/", "no scheme", None,
            "http://a.casino.example.com/p/1", "http://fine.example.com/p/1/2/3/4/5", "http://notnet/en", "http://host?q=a://b/c"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/de/", "net/", "block"),
        2: ("shop.example.com", "/de/2", "example.com/de/", "block"), 3: ("org", "/fr/", "org/fr/", "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("a.casino.example.com", "/p/1", None, got[6][3]),
        7: ("fine.example.com", "/p/1/2/3/4/5", None, "allow"), 8: ("notnet", "/en", None, "allow"), 9: ("host", "", None, "allow")}
    many = spark.range(200).selectExpr("id as page_id", "concat('http://h.example/', if(id % 2 = 0, 'good/', 'bad/'), id) as url",
                                       "cast(id % 2 = 0 as int) as fine")
    judged = url_filter.judge_urls(many, rules=[], label=F.col("fine"))
    assert {(r.template, r.verdict) for r in judged.select("template", "verdict").distinct().collect()} == {
        ("h.example/good/*", "allow"), ("h.example/bad/*", "block")}
    assert url_filter.judge_urls(pages.filter("false")).count() == 0


def test_pages_have_the_label_of_the_document_they_show(spark):
    # Pages and documents made up for the test.
    docs = spark.createDataFrame([(1, "Fish & chips\n\nare <good>"), (2, "Buy now!"), (3, "Buy  now!"), (4, ""), (5, "Rude"), (6, "New")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 0, 0), (4, 0, 0), (5, 1, 1), (6, None, 0)], "doc_id long, quality int, toxic int")
    articles = ["<h1>Fish</h1><p><b>Fish &amp; chips<br><p>are &lt;good&gt;</p>", "<p>Buy\u00a0now!</p>", "", "<p>Rude</p>", "<p>New</p>", "Other"]
    pages = [(i, f"http://h.example/{i}", f"<nav>Menu</nav><article>{a}</article>") for i, a in enumerate(articles)]
    pages = spark.createDataFrame([*pages, (6, None, None)], "page_id long, url string, html string")
    got = {r.page_id: r.label for r in url_filter.labelled_pages(pages, docs, labels).collect()}
    assert got == {0: 1, 1: 0, 2: None, 3: 0, 4: None, 5: None, 6: None}


def test_bad_paths_of_good_hosts_are_blocked(spark, tmp_path):
    # Pages and documents made up for the test.
    texts = [(i, f"{'Junk' if i % 4 == 0 else 'Prose'} number {i}", int(i % 4 > 0), 0) for i in range(200)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int, toxic int")
    rows.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    rows.select("doc_id", "quality", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    pages = [(i, f"http://h.example/{'news' if good else 'offers'}/{i}", f"<article><h1>{i}</h1><p>{t}</p></article>") for i, t, good, _ in texts]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: r.verdict for r in url_filter.page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: "allow" if good else "block" for i, _, good, _ in texts}


def test_small_and_deep_branches_of_a_large_host_are_seen(spark):
    path = "case when id < 50 then 'bad/' when id < 100 then 'a/b/c/d/e/bad/' when id < 5000 then 'a/b/c/d/e/good/' else 'good/' end"
    pages = spark.range(10_000).selectExpr("id as page_id", f"concat('http://h.example/', {path}, id) as url", "int(id >= 100) as fine")
    judged = url_filter.judge_urls(pages, rules=[], label=F.col("fine"))
    assert {(r.template, r.verdict, r["count"]) for r in judged.groupBy("template", "verdict").count().collect()} == {
        ("h.example/bad/*", "block", 50), ("h.example/a/b/c/d/e/bad/*", "block", 50),
        ("h.example/a/b/c/d/e/good/*", "allow", 4900), ("h.example/good/*", "allow", 5000)}


def test_licences_in_other_wordings():
    # Notices made up for the test.
    notices = {
        "Licensed under the MIT License": {"MIT"}, "Available under the terms of the MIT licence.": {"MIT"}, "This tool is MIT licensed": {"MIT"},
        "The MIT License (MIT)\nSPDX-License-Identifier: MIT": {"MIT"}, "Released under the Apache License 2.0": {"Apache-2.0"},
        "Dual-licensed under Apache-2.0 or the MIT license": {"Apache-2.0", "MIT"},
        "This program is licensed under the GNU General Public License, version 3": {"GPL"}, "Distributed under the GPLv2.": {"GPL"},
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation": {"LGPL"},
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": {"MPL"},
        "ISC License\n\nCopyright (c) 2020": {"ISC"}, "Use is under a 3-clause BSD license": {"BSD"}, "Dedicated to all under CC0 1.0": {"CC0"},
        "Text is available under the Creative Commons Attribution-ShareAlike License": {"CC-BY-SA"},
        "Photos: CC BY-NC-SA 3.0": {"CC-BY-NC-SA"}, "This work is licensed under a Creative Commons Attribution 4.0 International License.": {"CC-BY"},
        "She studied at MIT and has a driving license": set(), "The general public license fee rises": set()}
    finder = licences.NoticeFinder(licences.TEMPLATES)
    for before in (0, 3, 50):
        texts = [" ".join([*words(before, before), notice, *words(1, 50)]) for notice in notices]
        assert dict(zip(notices, map(set, finder.find(texts)))) == notices


def test_one_row_of_each_group_of_copies_stays(spark):
    same, other = " ".join(words(1, 50)), " ".join(words(2, 50))
    rows = [(5, same), (5, same), (None, same), (7, same), (7, other), (None, " ".join(words(3, 50))), (None, " ".join(words(3, 50))), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.keep_distinct(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, [rows[0], *rows[4:6], *rows[7:]]))


def test_quality_sample_is_bounded_for_rows_that_share_an_id(spark, monkeypatch):
    sizes, features_of = [], quality._features_of
    monkeypatch.setattr(quality, "_features_of", lambda rows: sizes.append(rows.count()) or features_of(rows))
    docs = spark.range(6000).selectExpr("case when id % 3 = 0 then null when id % 3 = 1 then 1 else id end as doc_id", "concat('Text ', id) as text")
    labels = spark.range(6000).selectExpr("id as doc_id", "int(id % 2) as quality")
    quality.train(docs.union(docs), labels, sample=300)
    assert len(sizes) == 2 and all(200 < n < 400 for n in sizes)


def test_blocks_of_a_large_group_are_dealt_apart(spark):
    rows = spark.range(4000).selectExpr("id", "id % 2 as kind")
    dealt = blocks.pair_blocks(rows, ["kind"], "id", 100)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    last = next(line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line)
    assert "left#" in last and "right#" in last
    assert dealt.select(F.spark_partition_id()).distinct().count() > 4


def test_a_notice_at_the_very_end_of_a_chunk_is_found(monkeypatch):
    monkeypatch.setattr(licences, "CHUNK_WORDS", 60)
    finder = licences.NoticeFinder(licences.TEMPLATES)
    for before in range(40, 60):
        text = " ".join([*words(before, before), "Released under the MIT License."])
        assert [set(found) for found in finder.find([text, text])] == [{"MIT"}] * 2


def test_a_path_value_can_be_good_below_one_parent_and_bad_below_another(spark):
    path = "concat(if(id % 2 = 0, 'shop', 'blog'), '/', if(id % 4 < 2, 'new', 'old'), '/', id)"
    pages = spark.range(400).selectExpr("id as page_id", f"concat('http://h.example/', {path}) as url", "int(id % 4 in (0, 3)) as fine")
    judged = url_filter.judge_urls(pages, rules=[], label=F.col("fine"))
    assert {(r.template, r.verdict, r["count"]) for r in judged.groupBy("template", "verdict").count().collect()} == {
        ("h.example/shop/new/*", "allow", 100), ("h.example/shop/old/*", "block", 100),
        ("h.example/blog/new/*", "block", 100), ("h.example/blog/old/*", "allow", 100)}


def test_short_items_are_found_as_whole_words_and_marked(spark):
    # Items and texts made up for the test.
    benchmark = spark.createDataFrame([(1, "Who is Ada?"), (2, "\u4ec0\u4e48\u662f\u5149"), (3, "art"), (4, "")], "item_id int, text string")
    texts = spark.createDataFrame([(1, "So: who  is ADA? Yes"), (2, "\u8bf7\u95ee\u4ec0\u4e48\u662f\u5149\u5440"), (3, "A party starts"), (4, None)], "key long, text string")
    found = decontamination.find_passages(texts, benchmark).collect()
    assert sorted((r.key, r.item_id, r.edits, r.short) for r in found) == [(1, 1, 0, True), (2, 2, 0, True)]
    docs = texts.withColumnRenamed("key", "doc_id")
    assert decontamination.without_passages(docs, benchmark).count() == 4
