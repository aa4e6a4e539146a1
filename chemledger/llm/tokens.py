"""Token ids of whole texts, quickly: each distinct word is encoded once per worker.

Byte-level and lower-casing word BPE never join characters across the start of a
whitespace run, so a text's ids are the ids of its words, joined. Words repeat far more
often than they are new, and the encoder remembers their ids. A text with other white space
than single spaces and line ends is encoded as a whole.
"""

from __future__ import annotations

import json
import os
import re
import struct

_LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-^`{-~]*)")
_encoders: dict = {}


def byte_characters() -> dict[int, str]:
    """The printable character byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Remembered(dict):
    """Word -> ids, made on first use. Once ``limit`` words are held, those not used since the
    last turn are forgotten, so frequent words stay and memory stays bounded."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = self.make(word)
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with one tokenizer file; ids come as little-endian unsigned 32-bit bytes.

    Strings of the file's special tokens become those tokens. ``memory`` bounds the remembered words.
    """

    def __init__(self, path: str, memory: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        kind = (settings["pre_tokenizer"] or {}).get("type")
        steps = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
        # A space belongs to the word after it, or is dropped; other tokenizers encode whole texts.
        self.spaced = kind == "ByteLevel" and not settings["normalizer"]
        self.lower = steps == ["NFC", "Replace", "Lowercase"]
        self.shown = str.maketrans({chr(b): c for b, c in byte_characters().items()})
        self.first = _Remembered(lambda word: self._word(word, ""), memory)
        self.later = _Remembered(lambda word: self._word(word, " "), memory) if self.spaced else self.first

    def whole(self, text: str) -> bytes:
        """Ids of a text encoded in one piece."""
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str, space: str) -> bytes:
        m = _LATIN_WORD.fullmatch(word)
        if not m:
            return self.whole(space + word)
        letters, marks = m.groups()
        if marks:
            return (self.later if space else self.first)[letters] + self.first[marks]
        letters = space + (letters.lower() if self.lower else letters)
        written = letters.encode().decode("latin-1").translate(self.shown)
        return _packed([t.id for t in self.model.tokenize(written)])

    def encode(self, text: str) -> bytes:
        """Ids of the text; the same as encoding it in one piece."""
        if not text:
            return b""
        words = text.replace("\n", " ").split(" ")
        if not (self.spaced or self.lower) or "" in words or len(words) != len(text.split()):
            return self.whole(text)
        if self.lower:
            return b"".join(map(self.first.__getitem__, words))
        if "\n" not in text:
            return self.first[words[0]] + b"".join(map(self.later.__getitem__, words[1:]))
        parts = []
        for line in text.split("\n"):
            head, *rest = line.split(" ")
            parts += (self.first["\n"], self.first[head], *map(self.later.__getitem__, rest))
        return b"".join(parts[1:])


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
