"""Token ids of whole texts, from a byte-level BPE file of the tokenizers library."""

from __future__ import annotations

import os
import re
import struct
from array import array
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space before a visible character always starts a new token, so text may be cut there.
_ODD_SPACE = re.compile(r" (?!\S)")
_WORD_START = re.compile(r" (?=\S)")

# Where the splitting rule of byte-level BPE is plain to see: stretches of Latin letters, digits,
# punctuation and line ends. Text with anything else goes through the whole tokenizer.
_LETTERS, _SIGNS = "A-Za-zÀ-ÖØ-öø-ɏ", "!-&(-/:-@\\[-`{-~"
_SIMPLE = re.compile(f" [\n0-9{_LETTERS}{_SIGNS}]+")
_STRETCHES = re.compile(f" ?[{_LETTERS}]+| ?[0-9]+| ?[{_SIGNS}]+|\n+(?!\\S)|\n+")

_ID = attrgetter("id")

TEXT_BYTES = 8 << 20  # text to encode at once: words recur, and each is looked up once


def _byte_characters() -> str:
    """The character by which byte-level BPE files write each byte: printable ones stand for
    themselves, the others follow from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return "".join(chr(b if b in shown else next(hidden)) for b in range(256))


def _binary(places: np.ndarray, data) -> pa.Array:
    """Byte strings that lie side by side in ``data``, between ``places``."""
    return pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data)])


def _places(strings: pa.Array) -> np.ndarray:
    return np.frombuffer(strings.buffers()[1], dtype=np.int64)


class TokenEncoder:
    """Token ids as little-endian unsigned 32-bit bytes, equal to those of the tokenizer."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.characters = _byte_characters()
        self.special = {t.content: struct.pack("<I", i) for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _simple(self, words: list[str]) -> pa.Array:
        """Ids of words of simple characters, each with the space before it."""
        stretches = pa.array(_STRETCHES.findall("".join(words)), pa.large_string())
        starts = np.flatnonzero(pc.starts_with(stretches, " ").to_numpy(zero_copy_only=False))
        coded = stretches.dictionary_encode()
        written = "\0".join(coded.dictionary.to_numpy(zero_copy_only=False)).encode().decode("latin-1").translate(self.characters)
        tokens, ends, tokenize = array("I"), array("q", [0]), self.model.tokenize
        for characters in written.split(self.characters[0]) if words else []:
            tokens.extend(map(_ID, tokenize(characters)))
            ends.append(len(tokens))
        ids = _binary(4 * np.array(ends), np.array(tokens, dtype="<u4")).take(coded.indices)
        del stretches, written, tokens
        return _binary(_places(ids)[np.append(starts, len(ids))], ids.buffers()[2] or b"")

    def _words(self, words: list[str]) -> pa.Array:
        """Ids of distinct words, each with the space before it."""
        simple = np.fromiter(map(bool, map(_SIMPLE.fullmatch, words)), dtype=bool, count=len(words))
        if simple.all():
            return self._simple(words)
        order = np.argsort(~simple, kind="stable")
        others = [self._whole(words[i]) for i in order[simple.sum():]]
        known = self._simple([words[i] for i in order[:simple.sum()]])
        return pa.concat_arrays([known, pa.array(others, pa.large_binary())]).take(pa.array(np.argsort(order)))

    def _plain(self, texts: list[str]) -> list[bytes]:
        if any(map(_ODD_SPACE.search, texts)):
            split = pa.array([_WORD_START.split(t) for t in texts], pa.large_list(pa.large_string()))
        else:
            split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        words, bounds = split.flatten(), split.offsets.to_numpy()
        # The first word of a text has no space before it.
        later = np.ones(len(words), dtype=bool)
        later[bounds[:-1]] = False
        firsts = list(map(self._whole, words.take(pa.array(bounds[:-1])).to_pylist()))
        coded = words.filter(pa.array(later)).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        del split, words, later
        ids = self._words([f" {w}" for w in distinct]).take(coded.indices)
        # One text's words lie side by side, and so do their ids.
        edges = _places(ids)[bounds - np.arange(len(bounds))].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        return [first + joined[a:b] for first, a, b in zip(firsts, edges, edges[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. A special token written in a text is that token, as the tokenizer
        reads it."""
        if not any(map(self.special_pattern.search, texts)):
            return self._plain(texts)
        parts = [self.special_pattern.split(t) for t in texts]
        plain, out = iter(self._plain([p for own in parts for p in own])), []
        for text in texts:
            named = map(self.special.__getitem__, self.special_pattern.findall(text))
            out.append(next(plain) + b"".join([s + next(plain) for s in named]))
        return out


@lru_cache(maxsize=1)
def token_encoder(tokenizer_json: str) -> TokenEncoder:
    """The encoder of a tokenizer file; Python workers outlive their tasks and read it once."""
    return TokenEncoder(tokenizer_json)
