"""Token ids of whole texts, with every distinct word encoded once per worker.

The tokenizers this serves never let a token span the gap in front of a single
space that stands between two other characters, so a text's ids are the ids of
its pieces between such gaps.  Words repeat; their ids are remembered.

A new word is often an old one with a mark or a capital.  Tokenizers split words
themselves before they merge, so the ids of a word's parts are remembered as well.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import regex

def byte_characters() -> list[str]:
    """The printable character of each byte: itself where it has a visible Latin-1 form, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


_GAP = re.compile(r"(?<=\S)(?= \S)")
_OTHER_SPACE = re.compile(r"[^\S \n]")
_REMEMBER_CHARS = 40
#: Words of these characters alone (line breaks may be inside) are composed, and all rules for letters and case agree on them.
_PLAIN = re.compile(r"[\n!-~\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+")
#: How byte-level tokenizers split a text that name no pattern of their own.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SHOWN = dict(enumerate(byte_characters()))
_ENCODERS: dict = {}


class _Memory(dict):
    """What ``encode`` gives for each key, filled on first use up to ``limit`` keys."""

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, key: str) -> bytes:
        ids = self.encode(key)
        if len(key) <= _REMEMBER_CHARS:
            if len(self) >= self.limit:
                self.clear()
            self[key] = ids
        return ids


def _own_split(tokenizer) -> tuple[regex.Pattern, bool] | None:
    """The pattern whose matches the tokenizer encodes one by one, and whether it lowers case first; None if unknown."""
    settings = json.loads(tokenizer.to_str())
    steps = {step["type"]: step for outer in (settings["pre_tokenizer"],) for step in outer.get("pretokenizers", [outer])}
    changes = settings["normalizer"] or {}
    changes = [step["type"] for step in changes.get("normalizers", [changes]) if step]
    split = steps.get("Split", {"pattern": {"Regex": _BYTE_LEVEL_SPLIT}, "behavior": "Isolated"})
    matches_only = split["behavior"] == "Isolated" or split["behavior"] == "Removed" and split["invert"]
    if "ByteLevel" in steps and set(steps) <= {"Split", "ByteLevel"} and set(changes) <= {"NFC", "Replace", "Lowercase"} and matches_only:
        return regex.compile(split["pattern"]["Regex"]), "Lowercase" in changes
    return None


class TextEncoder:
    """Encodes texts to packed little-endian ids of ``dtype``, without special tokens."""

    def __init__(self, tokenizer, limit: int = 1_000_000):
        tokenizer.encode_special_tokens = True
        self.tokenizer = tokenizer
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.split = _own_split(tokenizer)
        self.words, self.parts = _Memory(self._word, limit), _Memory(self._part, limit)
        self.model, self.packed = tokenizer.model, "H" if self.dtype.itemsize == 2 else "I"

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _part(self, part: str) -> bytes:
        """Ids of one match of the tokenizer's split; the model takes bytes as printable characters."""
        ids = [token.id for token in self.model.tokenize(part.encode().decode("latin-1").translate(_SHOWN))]
        return array(self.packed, ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a space and a word."""
        if self.split is None or not _PLAIN.fullmatch(word):
            return self._whole(" " + word)
        pattern, lower = self.split
        return b"".join(map(self.parts.__getitem__, pattern.findall(" " + (word.lower() if lower else word))))

    def encode(self, text: str) -> bytes:
        if "  " in text or "\n " in text or text.endswith(" ") or _OTHER_SPACE.search(text):
            first, *rest = _GAP.split(text)
            rest = [piece[1:] for piece in rest]
        else:
            first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self.words.__getitem__, rest))

    def ids(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encode(text), self.dtype)


def worker_encoder(path: str, load: Callable | None = None) -> TextEncoder:
    """This Python worker's encoder for a vocabulary file; what it remembers outlives a task."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _ENCODERS[path] = TextEncoder((load or Tokenizer.from_file)(path))
    return _ENCODERS[path]
