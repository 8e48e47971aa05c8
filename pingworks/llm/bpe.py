"""Byte-level BPE over many texts at once, from a rank file, with the tiktoken library.

Words repeat, so a text is cut at boundaries where no match of the split
pattern can cross, and each distinct piece is encoded once and remembered.  A
space after a non-space character is such a boundary: matches that contain a
non-space character hold white space at their start only.
"""

import base64
import functools
import os
import re

import numpy as np

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
ENGLISH_RANKS = "byte_bpe_50k.tiktoken"

# White space of any kind before a space: the space alone is no safe boundary there.
_RUN = re.compile(r"[\s\x1c-\x1f\x85] ")
_SAFE = re.compile(r"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")

# Unicode white space in runs so long that the library's matching of them would overflow its stack.
LONG_BLANK = 10_000
_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANK)


def rank_file(name: str, folder: str = None) -> str:
    """Path of a rank file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Codec:
    """Encodes texts to token ids and ids back to bytes, by one rank file."""

    def __init__(self, path: str, remembered: int = 600_000, long_text: int = 200_000):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(max(ranks.values()) + 1, bool)
        self.opens[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.known: dict[str, bytes] = {}
        self.remembered, self.long_text = remembered, long_text

    def _plain(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit numbers; long runs of white space are encoded apart.

        The split pattern matches such a run as a whole at the end of a text,
        and elsewhere all of it but the last character.
        """
        ids, start = [], 0
        for run in _BLANKS.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += [self._in_parts(text[start:run.start()]),
                    np.array(self.blanks.encode_ordinary(text[run.start():end]), "<u4").tobytes()]
            start = end
        return b"".join([*ids, self._in_parts(text[start:])])

    def _in_parts(self, text: str) -> bytes:
        """Ids of ``text``; long ones go in parts cut at safe boundaries."""
        parts, start = [], 0
        while len(text) - start > self.long_text and (cut := _SAFE.search(text, start + self.long_text)):
            parts.append(text[start:cut.start()])
            start = cut.start()
        parts.append(text[start:])
        return b"".join(np.array(self.encoding.encode_ordinary(p), "<u4").tobytes() for p in parts)

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces, each with its leading space, in one call; a token that opens with a space opens a piece."""
        edged = {p for p in pieces if not p or p[0].isspace() or p[-1].isspace() or len(p) > LONG_BLANK}
        self.known.update((p, self._plain(" " + p)) for p in edged)
        pieces = list(pieces - edged)
        if not pieces:
            return
        ids = np.array(self.encoding.encode_ordinary(" " + " ".join(pieces)), "<u4")
        starts = np.flatnonzero(self.opens[ids])
        if len(starts) != len(pieces):
            self.known.update((p, self._plain(" " + p)) for p in pieces)
            return
        raw, at = ids.tobytes(), [*(starts * 4).tolist(), len(ids) * 4]
        self.known.update((p, raw[at[i]:at[i + 1]]) for i, p in enumerate(pieces))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        cut = [None if len(t) > self.long_text or _RUN.search(t) else t.split(" ") for t in texts]
        if len(self.known) > self.remembered:
            self.known.clear()
        new = set().union(*(words[1:] for words in cut if words)) - self.known.keys()
        if new:
            self._learn(new)
        find = self.known.__getitem__
        return [self._plain(text) if words is None else self._plain(words[0]) + b"".join(map(find, words[1:]))
                for text, words in zip(texts, cut, strict=True)]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for; they need not be valid UTF-8."""
        return self.encoding.decode_bytes(ids)


@functools.lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per rank file and Python worker."""
    return Codec(path)
