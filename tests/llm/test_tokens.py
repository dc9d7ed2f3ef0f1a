"""Byte-pair encoding, decoding and packing against the tokenizers library and brute force."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer as LibraryTokenizer

from eventide.llm import bpe, packing

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the tests: fragments that are easy to cut or fold wrongly.
FRAGMENTS = ["a", "the", " ", "  ", "\n", "'s", "É", "ß", "Σ", "İ", "é", " ́", "中文", "😀", "1", "½", "<|endoftext|>", "<|", "\x1c", "\x85", "\xa0", "!", "...", "&&&", "ᄀ", "ᅡ", "K", "Th"]


def odd_texts():
    draw = random.Random(5)
    mixed = ["".join(draw.choices(FRAGMENTS, k=draw.randint(0, 25))) for _ in range(3000)]
    return [*mixed, "", "a" * 5000, "".join(draw.choices("acgt", k=9000)), "中文" * 2000, " " * 900]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_text_equal_the_library(name):
    path = os.path.join(FOLDER, name)
    library, codec = LibraryTokenizer.from_file(path), bpe.Tokenizer.read(path).codec()
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(np.array(ids, np.int32)) == library.decode(ids, skip_special_tokens=False)


def test_encode_and_decode_tables(spark):
    words = bpe.Tokenizer.read(os.path.join(FOLDER, "word_bpe_49k.json"))
    rows = [(1, "Hello, world", 5), (2, None, 6), (3, "", 7), (3, "", 7), (4, "x " * 50_000, 8)]
    df = spark.createDataFrame(rows, "id int, text string, ids int")  # a clashing column is replaced
    out = bpe.decode_ids(bpe.encode_texts(df, words), words).orderBy("id").collect()
    assert [(r.id, len(r.ids)) for r in out] == [(1, 3), (2, 0), (3, 0), (3, 0), (4, 50_000)]
    assert out[0].decoded == "hello</w> ,</w> world</w>" and out[1].decoded == out[2].decoded == ""
    assert bpe.encode_texts(df.where("id = 9"), words).count() == 0


def test_plan_uses_every_piece_and_comes_near_the_bound():
    draw = random.Random(1)
    for counts in ({}, {1024: 3}, {1: 5}, {600: 7, 424: 7}, Counter(min(1024, int(draw.expovariate(1 / 300)) + 1) for _ in range(20_000))):
        plan, used = packing.plan_sequences(dict(counts), 1024), Counter()
        for lengths, number in plan:
            assert sum(lengths) <= 1024
            for length in lengths:
                used[length] += number
        assert used == Counter(counts)
        total = sum(n * c for n, c in counts.items())
        assert sum(number for _, number in plan) <= -(-total // 1024) * 1.002 + 1


def test_plan_comes_near_the_best_where_no_lengths_fill_a_sequence():
    """At best four pieces share a sequence of 1,000 tokens or a little more: 10,334 sequences are enough."""
    counts = {400: 9000, 300: 9000, 250: 9000, 350: 5000}
    plan, used = packing.plan_sequences(counts, 1024), Counter()
    for lengths, number in plan:
        assert sum(lengths) <= 1024
        for length in lengths:
            used[length] += number
    assert used == counts
    assert sum(number for _, number in plan) <= 10_400


def test_packed_pieces_restore_every_document(spark):
    tokenizer = bpe.Tokenizer.read(os.path.join(FOLDER, "byte_bpe_50k.json"))
    codec, draw = tokenizer.codec(), random.Random(2)
    rows = [(i, draw.choice([None, "", "one two", "word " * draw.randint(1, 700)]), -1) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece int")
    pieces = packing.token_pieces(df, tokenizer, 2, capacity=100)
    out = packing.pack(pieces, ["doc_id", "piece"], capacity=100).orderBy("doc_id", "piece").collect()
    found = {i: [] for i, _, _ in rows}
    for r in out:
        assert r.start == len(found[r.doc_id]) and 1 <= r.length <= 100
        assert r.piece == 0 or r.length == 100  # only the first piece may be shorter
        found[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
    assert found == {i: [*codec.encode(t).tolist(), 2] for i, t, _ in rows}
    places = {}
    for r in out:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for place in places.values():
        ends = np.cumsum([0, *(length for _, length in sorted(place))])
        assert [offset for offset, _ in sorted(place)] == ends[:-1].tolist() and ends[-1] <= 100
    assert packing.pack(pieces.where("false"), ["doc_id", "piece"], capacity=100).count() == 0


def test_pieces_of_a_crowded_length_get_places_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_TOGETHER", 50)
    df = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 7L, id % 50 + 1) as length")
    out = packing.pack(df, ["doc_id"], capacity=64).collect()
    taken = Counter((r.sequence_id, p) for r in out for p in range(r.offset, r.offset + r.length))
    assert len(out) == 3000 and max(taken.values()) == 1
