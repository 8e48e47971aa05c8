"""Encoding, decoding and packing against the tokenizer libraries themselves."""

import os
import random
import zlib

import numpy as np
import pytest

from pingworks.llm.bpe import ENGLISH_RANKS, MULTILINGUAL_RANKS, Codec, rank_file
from pingworks.llm.byte_bpe import decode_ids, encode_texts
from pingworks.llm.packing import pack
from tests.llm.rows import ODD_TEXTS, documents, sentence

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary files")


def _texts():
    rng = random.Random(3)
    pieces = [" ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "a", "Bc", "é", "東", "1", "'s", ".", "🚌"]
    mixed = ["".join(rng.choices(pieces, k=rng.randrange(1, 30))) for _ in range(500)]
    return [*ODD_TEXTS, *mixed, sentence(rng, 4000)]


def test_codec_gives_the_librarys_ids_and_restores_the_bytes():
    codec, texts = Codec(rank_file(MULTILINGUAL_RANKS), remembered=50, long_text=100), [t or "" for t in _texts()]
    for start in range(0, len(texts), 50):
        part = texts[start:start + 50]
        for text, ids in zip(part, codec.encode(part), strict=True):
            ids = np.frombuffer(ids, "<u4").tolist()
            assert ids == codec.encoding.encode_ordinary(text), repr(text)
            assert codec.decode(ids) == text.encode()


def test_long_runs_of_white_space():
    codec = Codec(rank_file(MULTILINGUAL_RANKS))
    runs = [" " * 30_000, "\n" * 10_000, "\t \u3000" * 5_000 + "\n", " " * 9_999, "\x1c" * 12_000]
    texts = [a + run + b for run in runs for a, b in (("a", "b"), ("", ""), ("end.", ""), (" x y", "'s 1"))]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == codec.encoding.encode_ordinary(text)
    # The library itself can't encode these.
    for text in (" " * 2_000_000, "some words" + " " * 2_000_000 + "and more " * 40_000, "a\n" + "\n" * 1_000_000):
        ids = np.frombuffer(codec.encode([text])[0], "<u4").tolist()
        assert codec.decode(ids) == text.encode()


def test_encode_and_decode_whole_tables(spark):
    texts = _texts()
    ranks = rank_file(MULTILINGUAL_RANKS)
    rows = decode_ids(encode_texts(documents(spark, texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    assert all(bytes(r.decoded) == (texts[r.id] or "").encode() for r in rows)
    assert encode_texts(documents(spark, []), ranks).count() == 0


def test_packing_is_gapless_and_holds_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = _texts()
    expected = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]
    rows = pack(documents(spark, texts).repartition(5), rank_file(ENGLISH_RANKS), length=64).collect()
    rows.sort(key=lambda r: (r.sequence_id, r.offset))
    at, seen = 0, dict.fromkeys(range(len(texts)), 0)
    for r in rows:
        assert r.sequence_id * 64 + r.offset == at and r.offset + r.length <= 64 and r.length > 0
        assert r.doc_tokens == len(expected[r.id]) and r.start == seen[r.id]
        assert zlib.crc32(r.ids) == zlib.crc32(expected[r.id][r.start:r.start + r.length].tobytes())
        at, seen[r.id] = at + r.length, r.start + r.length
    assert seen == {i: len(x) for i, x in enumerate(expected)}
    assert pack(documents(spark, []), rank_file(ENGLISH_RANKS)).count() == 0
