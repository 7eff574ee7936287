"""Encoding, packing and token files against the tokenizers library itself."""

import os
import tempfile
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spotgrid.llm import packing, token_files, tokens
from tests.llm.rows import ODD_TEXTS, documents


def plain(name, texts, end):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [library.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(name):
    encoder = tokens.Encoder(tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    texts = [*ODD_TEXTS, "Don't we'll 12,5 á è.  x\u0085y \x0bv\x0cw", "İ İ ΣΣ ''s"]
    assert [x.tolist() for x in encoder.encode(texts, 2)] == plain(name, texts, 2)


def test_encoding_of_random_letters_and_marks_equals_the_library():
    rng, encoder = np.random.default_rng(12), tokens.Encoder(tokens.read_tokenizer(tokens.default_tokenizer()))
    # Made-up texts of capitals, combining marks, special casing and any other characters.
    some = [*"HJTWYAKhjtwyak .'", *map(chr, range(0x300, 0x370)), *"\u0130\u03a3\u212a\u212b\u01c5\u1e9e\u05b4", *"<|endoftext|>"]
    texts = ["H\u0331ad", "J\u030c", "T\u0308", "W\u030a", "H\u05b4\u0331"]
    texts += ["".join(rng.choice(some, 12)) for _ in range(6000)]
    anything = np.concatenate([np.arange(1, 0xD800), np.arange(0xE000, 0x11000)])
    texts += ["".join(map(chr, rng.choice(anything, 12))) + rng.choice(some) for _ in range(6000)]
    assert [x.tolist() for x in encoder.encode(texts, 2)] == plain("word_bpe_49k.json", texts, 2)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 70000) | st.integers(0, 1), max_size=90), min_size=1, max_size=5))
def test_words_round_trip(documents_ids):
    lengths = np.array([len(x) + 1 for x in documents_ids])
    ids = np.array([i for x in documents_ids for i in [*x, 1]], np.uint64)
    words, offsets = token_files.pack_words(ids, lengths)
    assert token_files.unpack_words(words).tolist() == ids.tolist()
    for k, first in enumerate(offsets):  # each document decodes on its own
        last = offsets[k + 1] if k + 1 < len(offsets) else len(words)
        assert token_files.unpack_words(words[first:last]).tolist() == [*documents_ids[k], 1]


def test_words_hold_as_many_ids_as_fit():
    rng = np.random.default_rng(5)
    ids = rng.integers(0, 2**63, 3000, dtype=np.uint64) >> rng.choice([0, 30, 44, 47, 55, 62, 63], 3000).repeat(9)[:3000].astype(np.uint64)
    lengths = np.full(100, 30)
    expected = []
    for first in range(0, 3000, 30):
        place = first
        while place < first + 30:
            fits = [(n, b) for n, b in token_files.LAYOUTS if place + n <= first + 30 and ids[place:place + n].max() < 1 << b]
            n, bits = fits[0] if fits else (1, None)
            code = token_files.LAYOUTS.index((n, bits)) if fits else token_files.ESCAPE
            expected.append(code << 60 | sum(int(x) << k * bits for k, x in enumerate(ids[place:place + n])) if fits else code << 60)
            expected += [] if fits else [int(ids[place])]
            place += n
    assert token_files.pack_words(ids, lengths)[0].tolist() == expected


def test_token_files_hold_documents_in_order(spark):
    docs = documents(spark, ODD_TEXTS + [f"word {i}" for i in range(200)])
    path = tempfile.mkdtemp(prefix="token-files-") + "/blocks"
    token_files.write_token_files(docs.repartition(5), path, tokens.default_tokenizer(), block_ids=500)
    rows = token_files.read_token_files(spark.read.parquet(path)).orderBy("doc_id").collect()
    expected = plain("word_bpe_49k.json", [r.text for r in docs.orderBy("doc_id").collect()], 1)
    start = 0
    assert len(rows) == len(expected)
    for row, ids in zip(rows, expected):
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_token_files_of_an_empty_table(spark):
    path = tempfile.mkdtemp(prefix="token-files-") + "/blocks"
    token_files.write_token_files(documents(spark, []), path, tokens.default_tokenizer())
    assert token_files.read_token_files(spark.read.parquet(path)).count() == 0


@given(st.lists(st.integers(1, 60), min_size=1, max_size=80))
def test_first_fit_decreasing_equals_a_plain_scan(sizes):
    bins, offsets = packing.first_fit_decreasing(np.array(sizes), 60)
    room, expected = [], {}
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        spot = next((b for b, r in enumerate(room) if r >= sizes[item]), len(room))
        if spot == len(room):
            room.append(60)
        expected[item] = (spot, 60 - room[spot])
        room[spot] -= sizes[item]
    assert [expected[i] for i in range(len(sizes))] == list(zip(bins.tolist(), offsets.tolist()))


def test_packing_places_every_id_once(spark):
    texts = ODD_TEXTS + [f"made up words {i} " * (i % 300) for i in range(300)]
    packed = packing.pack(documents(spark, texts), tokens.default_tokenizer(), group_chars=100_000)
    rows = packing.piece_digests(packed).toPandas()
    for doc, ids in enumerate(plain("word_bpe_49k.json", texts, 2)):
        pieces = rows[rows["doc_id"] == doc].sort_values("start")
        assert pieces["length"].sum() == len(ids) and set(pieces["doc_tokens"]) == {len(ids)}
        for piece in pieces.itertuples():
            part = np.array(ids[piece.start:piece.start + piece.length], "<u4")
            assert len(part) == piece.length and zlib.crc32(part.tobytes()) == piece.ids_crc32
    for _, inside in rows.groupby("sequence_id"):
        inside = inside.sort_values("offset")
        assert inside["offset"].tolist() == (inside["length"].cumsum() - inside["length"]).tolist()
        assert inside["length"].sum() <= packing.SEQUENCE
    assert rows["length"].sum() / (rows["sequence_id"].nunique() * packing.SEQUENCE) > 0.9


def test_packing_an_empty_table(spark):
    assert packing.pack(documents(spark, []), tokens.default_tokenizer()).count() == 0
