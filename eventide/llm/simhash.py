"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has a bit set where most of the document's word shingles have it set in their hash.
Documents whose fingerprints differ in few bits are linked, and linked documents form groups.

Fingerprints that differ in at most r of 64 bits agree in one of r + 1 runs of bits. Each run's value
names a shard: a BK-tree of the fingerprints that share it, whose children are keyed by their Hamming
distance to the parent, so that a search follows only the edges within the radius. Trees have a fixed
largest size. A crowded shard becomes several trees, and its fingerprints visit them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stored, with_text_columns
from eventide.llm.components import connected_components

SEED = 42
BITS = 64

#: Most fingerprints in one tree.
TREE_SIZE = 1000

#: (fingerprint, tree node) pairs that a task compares at a time.
PAIRS_AT_ONCE = 2_000_000


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, joined by spaces: A-Z in lower case, split at ASCII white
    space. A text with fewer words is one shingle; a text without words has none."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    count = max(1, len(parts) - words + 1)
    runs = map(b" ".join, zip(*(parts[i : i + count] for i in range(min(words, len(parts))))))
    return np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in runs), np.uint64, count)


def fingerprint(hashes: np.ndarray) -> int:
    """The 64-bit majority of the hashes, as a signed integer; ties are 0 bits, and so is no hash at all."""
    # Eight bits of each hash at a time are spread over the bytes of a word, which count up to 255.
    ones = np.zeros((BITS // 8, 8), np.int64)
    for i in range(0, len(hashes), 255):
        spread = (hashes[i : i + 255, None] >> np.arange(8, dtype=np.uint64)) & np.uint64(0x0101010101010101)
        ones += spread.sum(axis=0, dtype=np.uint64).view(np.uint8).reshape(8, 8)
    bits = (2 * ones > len(hashes)).T  # from (bit in byte, byte) to (byte, bit in byte)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def add_fingerprints(df: DataFrame, words: int = 3, text_col: str = "text") -> DataFrame:
    """Add ``fingerprint`` (64 bits as a signed integer), computed from the whole text. A null text counts
    as empty. A column of that name is replaced."""

    def make():
        return lambda texts: [pa.array([fingerprint(shingle_hashes(t, words)) for t in texts], pa.int64())]

    return with_text_columns(df, text_col, "fingerprint bigint", make)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair of start and count, end to end."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class BKForest:
    """BK-trees of many shards at once: ``tree`` names the shard of each code."""

    def __init__(self, codes: np.ndarray, tree: np.ndarray):
        self.codes = codes
        self.roots: dict[int, int] = {}
        members, cell = np.arange(len(codes)), tree.astype(np.int64)
        nodes, keys, first = [], [], True
        while len(members):
            order = np.argsort(cell, kind="stable")
            members, cell = members[order], cell[order]
            new = np.concatenate([[True], cell[1:] != cell[:-1]])
            if first:
                self.root_trees, self.root_nodes, first = cell[new], members[new], False
            else:
                nodes.append(members[new])
                keys.append(cell[new])
            parent = members[new][np.cumsum(new) - 1]
            rest = ~new
            members, parent = members[rest], parent[rest]
            # A code's next place is below its parent, in the child at its distance.
            cell = parent * (BITS + 1) + np.bitwise_count(codes[members] ^ codes[parent])
        if nodes:
            keys, nodes = np.concatenate(keys), np.concatenate(nodes)
            order = np.argsort(keys)
            self.keys, self.nodes = keys[order], nodes[order]
        else:
            self.keys = self.nodes = np.zeros(0, np.int64)

    def search(self, codes: np.ndarray, tree: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of searched codes and of the forest's codes within the radius in the same tree."""
        at = np.searchsorted(self.root_trees, tree)
        found = at < len(self.root_trees)
        found[found] = self.root_trees[at[found]] == tree[found]
        query, node = np.flatnonzero(found), self.root_nodes[at[found]] if len(self.root_nodes) else at[:0]
        hits = [(query[:0], node[:0])]
        while len(query):
            distance = np.bitwise_count(codes[query] ^ self.codes[node]).astype(np.int64)
            near = distance <= radius
            hits.append((query[near], node[near]))
            low = np.searchsorted(self.keys, node * (BITS + 1) + np.maximum(distance - radius, 0), "left")
            high = np.searchsorted(self.keys, node * (BITS + 1) + np.minimum(distance + radius, BITS), "right")
            query, node = np.repeat(query, high - low), self.nodes[ranges(low, high - low)]
        return np.concatenate([h[0] for h in hits]), np.concatenate([h[1] for h in hits])


def least_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of 0..size-1 the least number that it is linked to, directly or not."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == low).all() and (label[b] == low).all():
            return label
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]


def links_in_trees(codes: np.ndarray, tree: np.ndarray, grown: np.ndarray, asked: np.ndarray, radius: int):
    """Search each tree (of its ``grown`` rows) for the tree's ``asked`` rows. Returns, for every row, the
    least row that the links found connect it to."""
    forest_rows, asked_rows = np.flatnonzero(grown), np.flatnonzero(asked)
    forest = BKForest(codes[forest_rows], tree[forest_rows])
    work = np.cumsum(np.bincount(tree[forest_rows], minlength=tree.max(initial=0) + 1)[tree[asked_rows]])
    label = every = np.arange(len(codes))
    for part in np.split(asked_rows, np.flatnonzero(np.diff(work // PAIRS_AT_ONCE)) + 1):
        query, node = forest.search(codes[part], tree[part], radius)
        label = least_labels(
            len(codes), np.concatenate([every, part[query]]), np.concatenate([label, forest_rows[node]])
        )
    return label


def _search_trees(radius: int):
    """Spark function from rows sorted by shard and tree to links between owners of fingerprints."""
    names = ["run", "value", "first", "second"]

    def found(rows: pa.Table, tree: np.ndarray) -> pa.RecordBatch:
        codes, owner = rows["fingerprint"].to_numpy().view(np.uint64), rows["owner"].to_numpy()
        label = links_in_trees(codes, tree, rows["grown"].to_numpy(), rows["asked"].to_numpy(), radius)
        linked = label != np.arange(len(label))
        return pa.record_batch({"a": owner[linked], "b": owner[label[linked]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            keys = np.stack([rows[c].to_numpy() for c in names])
            tree = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))]).astype(np.int64)
            whole = int(np.searchsorted(tree, tree[-1]))  # the last tree may go on in the next batch
            if whole:
                yield found(rows.slice(0, whole), tree[:whole])
            rest = rows.slice(whole)
        if rest is not None:
            yield found(rest, np.zeros(len(rest), np.int64))

    return run


def link_fingerprints(fingerprints: DataFrame, distance: int = 3, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` between the owners of fingerprints that differ in at most ``distance`` bits.

    ``fingerprints`` has ``fingerprint`` and ``owner``, each fingerprint once. Not every pair is returned,
    but enough to connect all that the pairs connect.
    """
    width = BITS // (distance + 1)
    runs = [(i * width, BITS - i * width if i == distance else width) for i in range(distance + 1)]
    values = [
        F.shiftrightunsigned("fingerprint", at).bitwiseAND((1 << size) - 1 if size < BITS else -1) for at, size in runs
    ]
    members = fingerprints.select("fingerprint", "owner", F.posexplode(F.array(*values)).alias("run", "value"))
    crowded = (
        members.groupBy("run", "value")
        .count()
        .where(F.col("count") > tree_size)
        .select("run", "value", F.ceil(F.col("count") / tree_size).cast("int").alias("trees"))
    )
    own = F.pmod(F.xxhash64("fingerprint", F.lit("tree")), F.col("trees")).cast("int")
    placed = (
        members.join(crowded, ["run", "value"], "left")
        .withColumn("trees", F.coalesce("trees", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
        # Two trees meet once: the first one's rows grow the tree, the second one's search it.
        .select(
            "run",
            "value",
            F.least("own", "other").alias("first"),
            F.greatest("own", "other").alias("second"),
            "fingerprint",
            "owner",
            (F.col("own") <= F.col("other")).alias("grown"),
            (F.col("own") >= F.col("other")).alias("asked"),
        )
    )
    keys = ["run", "value", "first", "second"]
    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_search_trees(distance), "a bigint, b bigint")


def near_duplicates(
    df: DataFrame, words: int = 3, distance: int = 3, key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component_id`` for every row of ``df``: the smallest key among
    the documents that links of at most ``distance`` bits lead to, itself included.

    Keys are integers. Null and empty texts have fingerprint 0 and link like any other. Repeated rows stay
    repeated. Equal texts count as one while links are searched, however many there are.
    """
    found = stored(add_fingerprints(df.select(key, text_col), words, text_col).select(key, "fingerprint"), "fingerprints")
    distinct = found.groupBy("fingerprint").agg(F.min(key).alias("owner"))
    links = link_fingerprints(distinct.where(F.col("owner").isNotNull()), distance)
    merged = connected_components(links)
    groups = distinct.join(merged, distinct["owner"] == merged["node"], "left").select(
        F.col("fingerprint"), F.coalesce("component", "owner").alias("component_id")
    )
    return found.join(groups, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(
    df: DataFrame, words: int = 3, distance: int = 3, key: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest key, with all its
    columns. Of rows that repeat a key one stays; rows without a key go."""
    kept = near_duplicates(df, words, distance, key, text_col).where(F.col(key) == F.col("component_id"))
    return df.join(kept.select(key), key, "left_semi").dropDuplicates([key]).select(df.columns)
