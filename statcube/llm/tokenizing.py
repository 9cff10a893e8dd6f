"""Encoding whole texts with a tokenizer file, one remembered piece at a time.

A byte-level or regex-splitting tokenizer never joins characters across the
start of a run of white space. A text can therefore be cut there, and a piece
(mostly a word with the space before it) that a worker has seen before needs no
encoding again. A tokenizer of another kind gets whole texts.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

# A piece ends where a space or line feed follows a visible character. Other
# white space (tabs, no-break spaces) stays inside the piece, because tokenizers
# differ in what they count as white space.
PIECES = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")

# A worker remembers the first pieces that it meets, up to about 200 MB; later ones are encoded each time.
REMEMBERED = 1_000_000

# Characters of text encoded together.
CHUNK = 1_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text. It travels with the tasks (a few MB), so
    executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def cuts_at_spaces(definition: str) -> bool:
    """Whether the tokenizer splits texts by pattern before it merges characters."""
    pre = json.loads(definition).get("pre_tokenizer") or {}
    return any(step.get("type") == "Split" or (step.get("type") == "ByteLevel" and step.get("use_regex", True))
               for step in pre.get("pretokenizers", [pre]))


class TextEncoder:
    """Encodes texts; ``convert`` turns the ids of one piece into what is remembered of it."""

    def __init__(self, definition: str, convert: Callable[[list[int]], object]):
        # A task has one core. Threads of the library's own would only wait for those of other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._convert = convert
        self._cuts = cuts_at_spaces(definition)
        plain, *spaced = (self._tokenizer.encode(t, add_special_tokens=False).ids for t in ("a", " a", "\na"))
        self._drops_spaces = all(ids == plain for ids in spaced)
        self._known: dict[str, object] = {}

    def _pieces(self, text: str) -> list[str]:
        if not self._cuts:
            return [text]
        words = text.split()
        # Most texts have single spaces and line feeds only, which need no pattern.
        if " ".join(words) == text.replace("\n", " "):
            if self._drops_spaces:
                return words
            if "\0" not in text:
                return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        return PIECES.findall(text)

    def _encode(self, pieces: list[str]) -> dict[str, object]:
        found = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return {piece: self._convert(one.ids) for piece, one in zip(pieces, found)}

    def _chunk(self, texts: list[str]) -> Iterator[Iterable[object]]:
        cut = [self._pieces(text) for text in texts]
        missing = list(set().union(*cut).difference(self._known))
        if self._cuts and len(self._known) + len(missing) <= REMEMBERED:
            self._known.update(self._encode(missing))
            for pieces in cut:
                yield map(self._known.__getitem__, pieces)
        else:
            new = self._encode(missing)
            for pieces in cut:
                yield [new[p] if p in new else self._known[p] for p in pieces]

    def __call__(self, texts: Iterable[str | None]) -> Iterator[Iterable[object]]:
        """For each text, in order, the converted ids of its pieces; null is empty."""
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= CHUNK:
                yield from self._chunk(held)
                held, size = [], 0
        yield from self._chunk(held)


@functools.lru_cache(maxsize=2)
def text_encoder(definition: str, convert: Callable[[list[int]], object]) -> TextEncoder:
    """The worker's encoder, kept from task to task with the pieces it knows."""
    return TextEncoder(definition, convert)
