"""Encoding whole texts with a byte-level BPE tokenizer, each piece once.

Most of a corpus is words that were seen before, while a tokenizer's time goes
into splitting and merging them again. Byte-level BPE first splits a text by a
fixed pattern: a word with the one space before it, a run of digits, of other
signs or of white space. ``_cuts`` marks places where that pattern splits
whatever else the text holds, so the text's ids are those of the pieces between
these places, one after the other. Every task process keeps the ids of the
pieces that it has met, by a 64-bit hash of their bytes.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa

from hearth.llm.words import hash_words, text_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Texts are encoded in slices of about so many bytes; meanwhile a task holds over 20 times that.
ENCODE_BYTES = 1 << 20
_MOST_PIECES = 2_000_000
#: The tokenizer's results take far more memory than the ids kept of them.
_PIECES_AT_ONCE = 4_096

_SPACE = np.zeros(256, bool)
_SPACE[[*range(0x09, 0x0E), 0x20]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
_SIGN = np.zeros(256, bool)
_SIGN[0x21:0x7F] = True
_SIGN[[*b"0123456789"]] = False
_SIGN &= ~_LETTER
#: First bytes of characters that surely are no white space (of those beyond
#: ASCII, C2 and E1 to E3 begin some that are).
_SOLID = ~_SPACE
_SOLID[[*range(0x1C, 0x20), *range(0x80, 0xC3), 0xE1, 0xE2, 0xE3]] = False


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Whether the text surely splits before each byte."""
    cut = np.zeros(len(data), bool)
    solid = _SOLID[data]
    ends = solid & (data < 0x80)  # whether a character that is no white space ends here
    ends[1:] |= solid[:-1] & (data[:-1] >= 0xC0) & (data[:-1] < 0xE0)
    ends[2:] |= solid[:-2] & (data[:-2] >= 0xE0) & (data[:-2] < 0xF0)
    ends[3:] |= data[:-3] >= 0xF0
    space = _SPACE[data]
    single = space[1:-1] & ends[:-2] & solid[2:]
    cut[1:-1] = single
    cut[2:] |= single & (data[1:-1] != 0x20)
    letter = _LETTER[data]
    # U+00C0 to U+00FF are letters but for the signs of multiplication and division.
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut[1:] |= letter[:-1] & _SIGN[data[1:]]
    return cut


class TextEncoder:
    """Encodes texts exactly as the tokenizer file at ``path`` does, as 16-bit ids.
    The strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        # Tasks already use all cores; the library reads this when it is loaded.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids of this tokenizer need more than 16 bits")
        self.forget()

    def forget(self) -> None:
        """Drop the pieces met so far."""
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint16), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin (one more
        entry than texts). Null counts as empty."""
        data, rows = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint16), np.zeros(len(texts) + 1, np.int64)
        cut = _cuts(data)
        cut[rows[:-1][np.diff(rows) > 0]] = True
        starts = np.flatnonzero(cut)
        stops = np.append(starts[1:], len(data))
        piece, hashes = pd.factorize(hash_words(data, starts, stops))
        first = np.zeros(len(hashes), np.int64)
        first[piece[::-1]] = np.arange(len(piece))[::-1]
        if len(self.hashes) + len(hashes) > _MOST_PIECES:
            self.forget()
        order = np.argsort(hashes)
        numbers = np.zeros(len(hashes), np.int64)
        numbers[order] = self._numbers(hashes[order], data, starts[first[order]], stops[first[order]])
        numbers = numbers[piece]
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(ends[-1]) + np.repeat(self.ends[numbers] - ends[:-1], sizes)
        return self.ids[at], ends[np.searchsorted(starts, rows)]

    def _numbers(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The numbers of the pieces with these sorted hashes; new ones are encoded."""
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inner = at < len(self.hashes)
        new[inner] = self.hashes[at[inner]] != hashes[inner]
        if new.any():
            text = data.tobytes()
            pieces = [text[a:b].decode() for a, b in zip(starts[new].tolist(), stops[new].tolist())]
            numbers = len(self.ends) - 1 + np.arange(len(pieces))
            ids, sizes = [self.ids], []
            for k in range(0, len(pieces), _PIECES_AT_ONCE):
                found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces[k:k + _PIECES_AT_ONCE],
                                                                         add_special_tokens=False)]
                ids.append(np.fromiter((i for x in found for i in x), np.uint16))
                sizes += map(len, found)
            self.ids = np.concatenate(ids)
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.numbers = np.insert(self.numbers, at[new], numbers)
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            at = np.searchsorted(self.hashes, hashes)
        return self.numbers[at]

    def byte_lengths(self) -> np.ndarray:
        """How many bytes of text each id stands for."""
        lengths = np.zeros(1 << 16, np.int64)
        for token, k in self.tokenizer.get_vocab(with_added_tokens=False).items():
            lengths[k] = len(token)  # byte-level tokens spell each byte as one character
        return lengths


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
