"""SimHash fingerprints, BK-tree links and groups against brute force."""

import re

import numpy as np
import pytest
import xxhash

from eventide.llm import simhash
from eventide.llm.components import connected_components


def slow_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "a", "a B", "A b C d É \x0bx\x1cz y", "x y " * 400, "one two three four " * 90])
def test_fingerprint_equals_brute_force(text):
    assert simhash.fingerprint(simhash.shingle_hashes(text, 3)) % 2**64 == slow_fingerprint(text)


@pytest.mark.parametrize("tree_size", [1000, 30])
def test_links_connect_exactly_what_is_near(spark, tree_size):
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 2**63, 500, dtype=np.uint64)
    flips = [codes[:250] ^ (np.uint64(1) << draw.integers(0, 64, 250).astype(np.uint64)) for _ in range(2)]
    crowd = codes[0] ^ np.array([sum(1 << int(b) for b in draw.choice(12, 4)) for _ in range(800)], dtype=np.uint64)
    codes = np.unique(np.concatenate([codes, *flips, crowd]))
    near = np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3)
    expected = simhash.least_labels(len(codes), *near)
    df = spark.createDataFrame([(int(c.view(np.int64)), i) for i, c in enumerate(codes)], "fingerprint long, owner long")
    found = {r.node: r.component for r in connected_components(simhash.link_fingerprints(df, 3, tree_size)).collect()}
    assert [found.get(i, i) for i in range(len(codes))] == expected.tolist()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 600)] + [(7, 7), (None, 3), (600, 599), (600, 599)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 101), 0), **dict.fromkeys(range(501, 601), 500)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_and_what_stays(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long, 1), (3, long, 1), (3, long, 1), (9, long.replace("w7 ", "v7 "), 1), (4, None, 1), (2, "", 1), (8, "other words here", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    groups = simhash.near_duplicates(df).collect()
    assert sorted((r.doc_id, r.component_id) for r in groups) == [(2, 2), (3, 3), (3, 3), (4, 2), (5, 3), (8, 8), (9, 3)]
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 8]
    assert simhash.near_duplicates(df.where("false")).count() == 0
