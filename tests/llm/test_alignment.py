"""Tokens of two tokenizers linked over the same bytes, against brute force."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from eventide.llm import alignment
from eventide.llm.bpe import byte_symbols

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made up for the tests: fragments that the two tokenizers cut differently.
FRAGMENTS = ["the", "tokenizers", " ", "  ", "\n", "\t", "'s", "é", "中文", "😀", "ß", "123", "<s>", "<0x41>", "<|endoftext|>", "====", "\x00", "\x85", "\xa0", "aaaa", " of", " a", "."]


def slow_groups(text, byte_level, pieces):
    """Groups by comparing all token ends of the whole text."""
    symbols = {c: i for i, c in enumerate(byte_symbols())}
    a = byte_level.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text)
    bytes_a = [bytes(symbols[c] for c in byte_level.id_to_token(i)) for i in a.ids]
    bytes_b = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends = [{len(b"".join(parts[: i + 1])) for i in range(len(parts))} for parts in (bytes_a, bytes_b)]
    shared, groups = ends[0] & ends[1], []
    for side, (ids, parts) in enumerate(((a.ids, bytes_a), (b, bytes_b))):
        at, number = 0, 0
        for i, part in zip(ids, parts):
            if number == len(groups):
                groups.append(([], []))
            groups[number][side].append(i)
            at += len(part)
            number += at in shared
    return groups


def test_groups_links_and_counts_equal_brute_force(spark):
    draw = random.Random(11)
    texts = ["".join(draw.choices(FRAGMENTS, k=draw.randint(1, 30))) for _ in range(400)]
    texts += [None, "", " ", "a▁b", "x" * 3000, "the the of", "the the of", " " * 50, "one two " * 5000]
    byte_level = Tokenizer.from_file(FILES[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    expected = [slow_groups(t or "", byte_level, pieces) for t in texts]
    links = [Counter((i, j) for a, b in groups for i in a for j in b) for groups in expected]
    holders = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)

    df = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id int, text string, n_best string")
    aligned = alignment.align_tokens(df, alignment.TokenizerPair.read(*FILES))
    found = {r.doc_id: r for r in alignment.weigh_links(aligned).collect()}
    assert len(found) == len(texts)
    for n, groups in enumerate(expected):
        row = found[n]
        assert row.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (row.n_groups, row.n_links) == (len(groups), links[n].total())
        assert row.n_best == sum(t for (i, j), t in links[n].items() if holders[i, j] == most[i])
        assert row.count_sum == sum(t * holders[p] for p, t in links[n].items())
    assert alignment.weigh_links(alignment.align_tokens(df.where("false"), alignment.TokenizerPair.read(*FILES))).count() == 0


def test_rare_links_are_counted_when_few_pairs_are_broadcast(spark, monkeypatch):
    df = spark.createDataFrame([(1, "the cat sat"), (2, "the cat ran"), (3, "the end")], "doc_id int, text string")
    aligned = alignment.align_tokens(df, alignment.TokenizerPair.read(*FILES))
    sums = lambda: sorted((r.doc_id, r.n_best, r.count_sum) for r in alignment.weigh_links(aligned).collect())
    whole = sums()
    monkeypatch.setattr(alignment, "BROADCAST_ROWS", 1)
    assert sums() == whole


def test_stretches_are_divided_at_every_shared_end():
    draw = random.Random(2)
    for _ in range(200):
        ends, begins, shared, at = ([], []), ([0], [0]), [], 0
        for _ in range(draw.randint(1, 4)):  # texts, some of them empty
            last = draw.choice([0, draw.randint(1, 40)])
            found = [{*draw.sample(range(1, last + 1), draw.randint(1, last)), last} if last else set() for _ in range(2)]
            for side in (0, 1):
                ends[side].extend(at + e for e in sorted(found[side]))
                begins[side].append(len(ends[side]))
            shared += [at + e for e in sorted(found[0] & found[1])]
            at += last
        first = alignment.shared_groups(*(np.array(x, np.int64) for x in (*ends, *begins)))
        for side in (0, 1):
            after = [*first[side][1:].tolist(), len(ends[side])]
            assert [ends[side][i - 1] for i in after if i] == shared


def test_large_groups_are_counted_by_distinct_ids(monkeypatch):
    aligner = alignment.TokenizerPair.read(*FILES).aligner()
    texts = ["tokenizers 中文 中文中文", "é\u0301\u0301 tokenizers"]
    whole = [c.to_pylist() for c in aligner.align(texts)]
    monkeypatch.setattr(alignment, "LISTED_LINKS", 1)
    assert [c.to_pylist() for c in aligner.align(texts)] == whole
