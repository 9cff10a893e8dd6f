"""Finding licence notices in documents.

Each text is read in windows of words that overlap by half. MinHash values of a window's
word pairs look up templates; the pairs in the window then decide exactly which part of
the template is there.

Short notices need small windows. Templates are grouped by length, and windows have twice
the length of their group, so each occurrence lies whole in a window and makes up at least
a quarter of it. One value is a band: with 40 bands such a window meets its template with
a probability above 0.99999.

Wordings so short that no pair may be missing are found without MinHash: one of their pairs
is looked up, and its surroundings decide.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statcube.llm.corpus import read
from statcube.llm.shingles import windows_hashed, word_hashes

# Separates the wordings of a template. One of them is enough.
OR = " | "


def _named(name: str, *short: str) -> str:
    """Usual wordings of notices that give a licence's name (what stands before "License") or a short name."""
    return OR.join([f"under the {name} License", f"subject to the {name} License", f"either the {name} License",
                    f"or the {name} License", f"version 2 of the {name} License", f"{name} License, Version 2",
                    f"{name} License Copyright",
                    *(f"{verb} under {s}" for s in short for verb in ("licensed", "released", "distributed", "published", "available")),
                    *(wording for s in short for wording in (f"{s} licensed", f"License-Identifier: {s}"))])


def _commons(code: str, *terms: str) -> str:
    """Wordings of a Creative Commons licence, by its code and by its full names."""
    return OR.join([f"CC {code} 4.0", f"under CC {code} license", f"licensed under CC-{code}",
                    *(f"Creative Commons {t} {end}" for t in terms for end in ("4.0", "License"))])


# Common notices, by SPDX identifier without the version. Any digits match.
TEMPLATES: Mapping[str, str] = {
    "Apache-2.0": _named("Apache", "Apache"),
    "MIT": _named("MIT", "MIT"),
    "MIT (text)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "GPL": _named("GNU General Public", "GPL", "GNU GPL", "GPLv3"),
    # Longer passages of this notice are the same in those of its sister licences.
    "GPL (text)": "under the terms of the GNU General Public License as published",
    "LGPL": _named("GNU Lesser General Public", "LGPL", "GNU LGPL", "LGPLv3") + OR + "under the GNU Library General Public License",
    "AGPL": _named("GNU Affero General Public", "AGPL", "GNU AGPL", "AGPLv3"),
    "MPL": _named("Mozilla Public", "MPL"),
    "ISC": _named("ISC", "ISC"),
    "ISC (text)": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "BSD": OR.join([_named("BSD", "BSD"), "BSD 3-Clause License", "3-Clause BSD License", "under a BSD-style license"]),
    "BSD (text)": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                  "that the following conditions are met",
    "CC0": OR.join(["CC0 1.0", "under CC0", "License-Identifier: CC0", "Creative Commons Zero", "Creative Commons CC0",
                    "has waived all copyright and related or neighboring rights"]),
    "CC-BY-NC-SA": _commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"),
    "CC-BY-NC-ND": _commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
    "CC-BY-NC": _commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND": _commons("BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "CC-BY-SA": _commons("BY-SA", "Attribution-ShareAlike", "Attribution-Share Alike"),
    "CC-BY": OR.join(["CC BY 4.0", "under CC BY license", "Creative Commons Attribution 4.0", "Creative Commons Attribution License"]),
}

BANDS = 40

# The share of a template's word pairs that must be there.
CONTAINED = 0.85

# Words hashed together.
CHUNK_WORDS = 300_000

SHORTEST = 4
NOTHING = np.uint64(2 ** 64 - 1)

# Letters in lower case, all digits alike, other ASCII characters as spaces.
_PLAIN = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalpha() else 48 if 48 <= c < 58 else 32 for c in range(256))


# Words that notices have or leave out at will, and British spelling.
_OPTIONAL = {b"a", b"an", b"the", b"of", b"terms"}
_SPELLING = {b"licence": b"license", b"licenced": b"licensed"}


def plain_words(text: str | None) -> list[bytes]:
    return [_SPELLING.get(w, w) for w in (text or "").encode("utf-8", "replace").translate(_PLAIN).split() if w not in _OPTIONAL]


def _factors() -> np.ndarray:
    return np.random.default_rng(1).integers(0, 2 ** 63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class NoticeFinder:
    """Searches texts for templates (name -> text, or several wordings with ``OR`` between them)."""

    def __init__(self, templates: Mapping[str, str], contained: float = CONTAINED):
        self._contained = contained
        self._factors = _factors()
        self._groups: dict[int, list[tuple[str, np.ndarray]]] = {}
        # By one of its pairs, each wording that must be there whole.
        self._whole: dict[int, list[tuple[str, np.ndarray, int]]] = {}
        self._longest = 0
        for name, text in ((name, wording) for name, wordings in templates.items() for wording in wordings.split(OR)):
            words = plain_words(text)
            if len(words) > 1:
                length = max(SHORTEST, 1 << (len(words) - 1).bit_length())
                self._longest = max(self._longest, length)
                in_order = windows_hashed(word_hashes(words), 2)
                pairs = np.unique(in_order)
                if (len(pairs) - 1) / len(pairs) < contained:
                    # Long words make rare pairs.
                    rare = max(range(len(in_order)), key=lambda i: len(words[i]) + len(words[i + 1]))
                    self._whole.setdefault(int(in_order[rare]), []).append((name, pairs, length))
                else:
                    self._groups.setdefault(length, []).append((name, pairs))
        # For each factor, the least value of every template.
        self._wanted = {length: [np.array([(p * factor).min() for _, p in group]) for factor in self._factors]
                        for length, group in self._groups.items()}
        self._rare = np.array(sorted(self._whole), np.uint64)

    def find(self, texts: list[str | None]) -> list[dict[str, float]]:
        """For each text, the templates in it and the share of their word pairs."""
        found: list[dict[str, float]] = [{} for _ in texts]
        words: list[bytes] = []
        owners: list[tuple[int, int]] = []
        for i, text in enumerate(texts):
            own = plain_words(text)
            for start in range(0, len(own), CHUNK_WORDS):
                # Parts of a long text overlap by the longest window.
                part = own[start:start + CHUNK_WORDS + 2 * self._longest]
                words += part
                owners.append((i, len(part)))
                if len(words) >= CHUNK_WORDS:
                    self._search(words, owners, found)
                    words, owners = [], []
        self._search(words, owners, found)
        return found

    def _search(self, words: list[bytes], owners: list[tuple[int, int]], found: list[dict[str, float]]) -> None:
        if len(words) < 2:
            return
        owner = np.repeat([i for i, _ in owners], [n for _, n in owners])
        pairs = windows_hashed(word_hashes(words), 2)
        within = owner[1:] == owner[:-1]
        for at in np.nonzero(np.isin(pairs, self._rare) & within)[0].tolist():
            for name, template, length in self._whole[int(pairs[at])]:
                near = slice(max(0, at - length), at + length)
                if np.isin(template, pairs[near][within[near] & (owner[:-1][near] == owner[at])]).all():
                    found[owner[at]][name] = 1.0
        if not self._groups:
            return
        longest = max(self._groups)
        padded = np.full(-(-len(pairs) // longest) * longest + longest, NOTHING)
        padded[:len(pairs)] = pairs
        usable = np.zeros(len(padded), bool)
        usable[:len(pairs)] = within
        hits: dict[int, set[int]] = {length: set() for length in self._groups}
        for number, factor in enumerate(self._factors):
            # Least values of ever longer runs, each made from two of half the length.
            least = np.where(usable, padded * factor, NOTHING).reshape(-1, SHORTEST).min(1)
            length = SHORTEST
            while length <= longest:
                if length in self._groups:
                    wanted = self._wanted[length][number]
                    hits[length].update(np.nonzero(np.isin(np.minimum(least[:-1], least[1:]), wanted))[0].tolist())
                length *= 2
                if length <= longest:
                    least = least.reshape(-1, 2).min(1)
        for length, windows in hits.items():
            for window in windows:
                a, b = window * length, min((window + 2) * length, len(pairs))
                for i in np.unique(owner[a:b]):
                    there = pairs[a:b][within[a:b] & (owner[a:b] == i)]
                    for name, template in self._groups[length]:
                        share = float(np.isin(template, there).mean())
                        if share >= self._contained:
                            found[i][name] = max(share, found[i].get(name, 0.0))


def find_notices(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, contained: float = CONTAINED,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each template found in each row of ``docs``: ``doc_id``, ``licence``, ``containment``.

    Null and empty texts hold none; repeated rows are all reported. Templates of a single
    word are not searched for.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(templates, contained)
        for batch in batches:
            hits = [(i, name, share) for i, notices in enumerate(finder.find(batch.column("text").to_pylist()))
                    for name, share in sorted(notices.items())]
            if hits:
                at, names, shares = zip(*hits)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at)), pa.array(names), pa.array(shares)],
                                                 ["doc_id", "licence", "containment"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, licence string, containment double")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    return find_notices(read(spark, folder, "documents"))
