"""Words of many texts at once as 64-bit hashes, and hashes of runs of words, with numpy.

Words are the runs of bytes other than space and the control characters 9 to
13, as stored; ``TERMS`` reads letters and digits only.  Everything works on the texts' joined UTF-8 bytes, so no string
object is made for a word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE = 1 << 21

_U = np.uint64
_STEP, _ODD, _TURN = _U(0x9E3779B97F4A7C15), _U(0xD6E8FEB86659FD93), _U(0xA0761D6478BD642F)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    values = (values ^ (values >> _U(32))) * _ODD
    values = (values ^ (values >> _U(32))) * _ODD
    return values ^ (values >> _U(32))


_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False
_LETTERS = mix((np.arange(256, dtype=np.uint64) + _U(1)) * _STEP) * _IS_WORD
_LOWERED = _LETTERS.copy()
_LOWERED[65:91] = _LETTERS[97:123]
# Letters and digits, with A to Z read as a to z, and all characters beyond ASCII.
TERMS = np.where([b > 127 or chr(b).isalnum() for b in range(256)], _LOWERED, _U(0))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, _U(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


_UP, _DOWN = _powers(int(_TURN), PIECE), _powers(_inverse(int(_TURN)), PIECE)


@dataclass
class Words:
    """``hashes`` of all words in order; text *i* holds those from ``ends[i - 1]`` (0 at first) to ``ends[i]``."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.ends)), self.ends - self.begins)


def word_bytes(texts: pa.Array, is_word: np.ndarray = _IS_WORD):
    """``(data, offsets, first)``: joined bytes, each text's byte offsets, and the offset of each word's first byte."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = is_word[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    opens[begins] = inside[begins]
    return data, offsets, np.flatnonzero(opens)


def words_of(texts: pa.Array, lower: bool = False, letters: np.ndarray = None) -> Words:
    """The words of non-NULL ``texts``; ``lower`` reads A to Z as a to z; ``letters`` has a value per byte, 0 outside words."""
    letters = letters if letters is not None else _LOWERED if lower else _LETTERS
    data, offsets, first = word_bytes(texts, letters > 0)
    hashes = np.empty(len(first), np.uint64)
    cuts = np.unique(np.r_[np.searchsorted(first, np.arange(0, len(data), PIECE // 2)), len(first)])
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        start, stop = first[a], first[b] if b < len(first) else len(data)
        up, down = (_UP, _DOWN) if stop - start <= PIECE else (
            _powers(int(_TURN), stop - start), _powers(_inverse(int(_TURN)), stop - start))
        at = first[a:b] - start
        hashes[a:b] = np.add.reduceat(letters[data[start:stop]] * up[:stop - start], at) * down[at]
    edges = np.searchsorted(first, offsets)
    return Words(mix(hashes), edges[:-1], edges[1:])


def window_hashes(words: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """The hash of the ``length`` words from each position that has so many after it."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    words = mix(words + _U(salt)) if salt else words
    turn, size, have = int(_TURN), 1, words
    for bit in bin(length)[3:]:
        have = have[:-size] * _U(pow(turn, size, 1 << 64)) + have[size:]
        size *= 2
        if bit == "1":
            have = have[:-1] * _TURN + words[size:]
            size += 1
    return mix(have)


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = 1 << 24):
    """``batch`` in parts of about ``most_bytes`` of text in ``column``, one row at least."""
    texts = batch.column(column).cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
