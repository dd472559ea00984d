"""Token ids of whole texts, one library call per distinct piece instead of one per text.

The vocabulary files split a text before every run of white space that
follows other characters and between a letter and punctuation, and merge
nothing across those points.  A text's ids are therefore the ids of these
pieces, joined.  Each worker keeps the ids of the pieces it has met in flat
arrays and looks them up by a 64-bit hash, so that only new pieces reach the
tokenizer.  The vocabulary's own marks, such as an end-of-text sign, may hold
such points; texts with one of them are encoded in one piece.
"""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from .words import range_hashes, split_words, text_bytes

KNOWN_WORDS = 2_000_000

# White space outside ASCII: texts that hold it are encoded in one piece.
_OTHER_SPACE = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# An ASCII letter ends a piece before ASCII punctuation; an apostrophe may start a suffix such as 's.
_LETTER, _PUNCTUATION = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum() and b != ord("'")]] = True


class Encoder:
    """Encodes Arrow text columns with a tokenizer file; ids are those of the plain library call."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_file(path)
        self._marks = [token.content for token in self._library.get_added_tokens_decoder().values()]
        self.size = self._library.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self._keys, self._pool = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._begin, self._count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _call(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self._library.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(counts.sum())), counts

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        ids, counts = self._call(texts)
        at = np.searchsorted(self._keys, keys)
        begin = len(self._pool) + np.cumsum(counts) - counts
        self._keys, self._begin = np.insert(self._keys, at, keys), np.insert(self._begin, at, begin)
        self._count, self._pool = np.insert(self._count, at, counts), np.concatenate([self._pool, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column in order, and the offset of each row in them; null gives no ids."""
        if any(pc.any(found).as_py() for found in (
                pc.match_substring_regex(texts, _OTHER_SPACE), *(pc.match_substring(texts, m) for m in self._marks))):
            return self._encode_whole(texts)
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        words = split_words(data, offsets)
        inner = np.ones(len(words.ends), bool)
        inner[words.offsets[1:][np.diff(words.offsets) > 0] - 1] = False
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
        cut[offsets] = cut[words.ends[inner]] = True
        cuts = np.flatnonzero(cut)
        keys, sample, unit = np.unique(range_hashes(data, cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        if len(self._keys) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self._keys)
        new[inside] = self._keys[at[inside]] != keys[inside]
        if new.any():
            raw = data.tobytes()
            spans = zip(cuts[:-1][sample[new]].tolist(), cuts[1:][sample[new]].tolist())
            self._learn(keys[new], [raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self._keys, keys)
        counts = self._count[at][unit]
        ends = np.cumsum(counts)
        ids = self._pool[np.repeat(self._begin[at][unit] - ends + counts, counts) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[np.searchsorted(cuts, offsets)]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = self._call([t or "" for t in texts.to_pylist()])
        return ids, np.concatenate([[0], np.cumsum(counts)])


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
