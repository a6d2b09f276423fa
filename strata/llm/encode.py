"""Exact tokenizer output for whole texts, encoding each distinct piece of text once.

The tokenizers used here never build a token from characters on both sides of the gap between a word and the white space
after it, or between a letter and the punctuation mark after it, so a text can be cut there and its pieces encoded alone:
the tokens of the pieces, in order, are those of the text. Pieces repeat a lot, so a worker keeps the results of those it
has met, and begins anew when they take too much memory.

Pieces are found, hashed and put together with numpy for many texts at once, and known by their 64-bit hash. With two million
pieces kept, the chance that a new one is taken for another is below one in a million million.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from strata.llm.words import hash_spans, text_bytes

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# The characters with Unicode's White_Space property, as the tokenizers' patterns take them.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_ASCII_SPACE = np.isin(np.arange(256), [ord(c) for c in WHITE_SPACE if c < "\x80"])
_WIDE_SPACE = {n: np.array([int.from_bytes(b) for c in WHITE_SPACE if len(b := c.encode()) == n]) for n in (2, 3)}
_LEADS = np.isin(np.arange(256), [c.encode()[0] for c in WHITE_SPACE if c >= "\x80"])
_MARKS = np.isin(np.arange(256), list(b".,;:!?"))
_LETTERS = np.isin(np.arange(256), [c for c in range(128) if chr(c).isalpha()])
# The second bytes of Latin letters with accents, whose first byte is 0xC3.
_ACCENTED = np.isin(np.arange(256), [c - 64 for c in range(0xC0, 0x100) if chr(c).isalpha()])
# Memory for the tokens of pieces, which take about 40 bytes each.
KEPT_BYTES = 80_000_000


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces that can be encoded alone begin: at each text, each run of white space after a word and each mark after a letter.

    ``data`` and ``bounds`` are as ``text_bytes`` returns them.
    """
    size = int(bounds[-1])
    space = _ASCII_SPACE[data]
    leads = np.flatnonzero(_LEADS[data])
    for width, codes in _WIDE_SPACE.items():
        code = sum(data[leads + k].astype(np.int64) << 8 * (width - 1 - k) for k in range(width))
        found = leads[np.isin(code, codes)]
        for k in range(width):
            space[found + k] = True
    begins = space[:size].copy()
    begins[1:] &= ~space[:size - 1]
    marks = np.flatnonzero(_MARKS[data[:size]])
    marks = marks[marks > 1]
    begins[marks[_LETTERS[data[marks - 1]] | (data[marks - 2] == 0xC3) & _ACCENTED[data[marks - 1]]]] = True
    begins[bounds[:-1][bounds[:-1] < size]] = True
    return np.flatnonzero(begins)


class PieceEncoder:
    """Token ids of texts by one tokenizer, given as the text of its JSON file."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A special token splits a text before anything else happens to it, so it can stand between pieces.
        special = [t for t in json.loads(spec).get("added_tokens", []) if t["special"]]
        self._between = special[0]["content"] if special else None
        self._between_id = special[0]["id"] if special else -1
        self._forget()

    def _forget(self) -> None:
        # Hashes of known pieces in order, and where each one's tokens begin and end in ``_tokens``.
        self._hashes, self._from, self._to = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self._tokens, self._used = np.empty(1 << 16, "<u4"), 0

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        done = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in done]

    def _encode_pieces(self, pieces: list[str]) -> list[np.ndarray]:
        """The tokens of each piece."""
        out: list = [None] * len(pieces)
        alone = [k for k, p in enumerate(pieces) if not self._between or self._between[0] in p]
        for k, ids in zip(alone, self._encode([pieces[k] for k in alone])):
            out[k] = ids
        joined = [k for k, ids in enumerate(out) if ids is None]
        for i in range(0, len(joined), 8192):
            parts = [joined[j:j + 64] for j in range(i, min(i + 8192, len(joined)), 64)]
            for part, ids in zip(parts, self._encode([self._between.join([pieces[k] for k in part]) for part in parts])):
                ends = [*np.flatnonzero(ids == self._between_id).tolist(), len(ids)]
                start = 0
                for k, end in zip(part, ends, strict=True):
                    out[k] = ids[start:end]
                    start = end + 1
        return out

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Keep the tokens of new pieces, given in the order of their hashes."""
        found = self._encode_pieces(pieces)
        ends = self._used + np.cumsum([len(ids) for ids in found])
        if ends[-1] > len(self._tokens):
            self._tokens = np.append(self._tokens[:self._used], np.empty(int(ends[-1]), "<u4"))
        np.concatenate(found, out=self._tokens[self._used:ends[-1]])
        places = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, places, hashes)
        self._from = np.insert(self._from, places, np.append(self._used, ends[:-1]))
        self._to = np.insert(self._to, places, ends)
        self._used = int(ends[-1])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts (large strings without NULL) in a row, and offsets: text i has ids [offsets[i], offsets[i + 1])."""
        data, bounds = text_bytes(texts)
        starts = piece_starts(data, bounds)
        if not len(starts):
            return np.empty(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
        stops = np.append(starts[1:], bounds[-1])
        hashes, which = np.unique(hash_spans(data, starts, stops), return_inverse=True)
        if 24 * len(self._hashes) + 4 * self._used > KEPT_BYTES:
            self._forget()
        places = np.searchsorted(self._hashes, hashes)
        new = np.flatnonzero((places == len(self._hashes)) | (np.append(self._hashes, np.uint64(0))[places] != hashes))
        if len(new):
            example = np.empty(len(hashes), np.int64)
            example[which] = np.arange(len(which))
            spans = zip(starts[example[new]].tolist(), stops[example[new]].tolist())
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in spans])
            places = np.searchsorted(self._hashes, hashes)
        begins = self._from[places]
        lengths = (self._to[places] - begins)[which]
        ends = np.append(0, np.cumsum(lengths))
        ids = self._tokens[np.repeat(begins[which] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=2)
def encoder(spec: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer, kept between tasks."""
    return PieceEncoder(spec)
