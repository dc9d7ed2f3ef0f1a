"""Nearest-vector search over whole tables, exact and approximate, in tiles.

Queries and candidates are dealt into blocks, and each pair of blocks is one task: a matrix product, and
the best few of every query. The lists of a query are merged level by level until one is left. No task
holds more than a block of each, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import stored

#: Rows of a tile: candidates and queries.
CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 4096

#: Queries multiplied at a time within a tile.
QUERIES_AT_ONCE = 256

#: Lists of one query that one step merges.
MERGED_AT_ONCE = 16


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``size`` of rows whose vector is not null or empty and has only
    finite components. A repeated id counts once."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = df.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    return rows.select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.size(vector_col).alias("size")
    ).dropDuplicates(["id"])


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The rows of a list column as a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        enough = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        enough = np.arange(len(scores))
    return enough[np.lexsort((ids[enough], -scores[enough]))[:k]]


def search_in_tiles(
    candidates: DataFrame, is_query: Column, k: int, tile: Callable[[pa.Table, pa.Table], pa.Table], kind: str
) -> DataFrame:
    """The k best ``vec_id`` of each ``query_id`` by ``score``, with ``rank`` from 1.

    ``tile`` gets a block of queries and one of candidates, both rows of ``candidates``, whose vectors have
    equally many components, and returns up to k candidates for each query. ``kind`` is the score's type.
    """
    counts = candidates.agg(F.count("*"), F.count_if(is_query)).first()
    shards, blocks = -(-counts[0] // CANDIDATE_BLOCK) or 1, -(-counts[1] // QUERY_BLOCK) or 1
    dealt = F.xxhash64("id")
    shard, block = F.pmod(dealt, F.lit(shards)).cast("int"), F.pmod(dealt, F.lit(blocks)).cast("int")
    keys = ["size", "shard", "block"]
    left = candidates.where(is_query).withColumn("block", block).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    right = candidates.withColumn("shard", shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    # New names for one side: both come from the same table, whose columns a cogroup can't tell apart.
    right = right.select([F.col(c).alias(f"other_{c}") for c in right.columns])

    def of_tile(queries: pa.Table, others: pa.Table) -> pa.Table:
        others = others.rename_columns([c.removeprefix("other_") for c in others.column_names])
        names = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64() if kind == "bigint" else pa.float64(), "shard": pa.int32()}
        if not len(queries) or not len(others):
            return pa.table({n: pa.array([], t) for n, t in names.items()})
        others = others.combine_chunks().take(np.argsort(others["id"].to_numpy(), kind="stable"))
        found = tile(queries, others)
        shard = pa.array(np.full(len(found), others["shard"][0].as_py()), pa.int32())
        return found.append_column("shard", shard).select(list(names)).cast(pa.schema(list(names.items())))

    found = (
        left.groupBy(*keys).cogroup(right.groupBy(*(f"other_{c}" for c in keys))).applyInArrow(of_tile, f"query_id bigint, vec_id bigint, score {kind}, shard int")
    )
    lists, order = shards, [F.desc("score"), "vec_id"]
    while True:
        lists = -(-lists // MERGED_AT_ONCE)
        found = found.withColumn("shard", F.floor(F.col("shard") / MERGED_AT_ONCE).cast("int"))
        rank = F.row_number().over(Window.partitionBy("query_id", "shard").orderBy(*order))
        found = found.withColumn("rank", rank).where(F.col("rank") <= k)
        if lists == 1:
            return found.select("query_id", "rank", "vec_id", "score")
        found = found.drop("rank")


def exact_top_k(
    df: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """For each query row the k other rows of the highest integer inner product, ties to the smaller id.

    Components are turned into floor(scale * x). Products are exact as long as they stay under 2^53.
    ``is_query`` is a condition on ``id``. See :func:`usable_vectors` for rows that take no part; vectors of
    different length aren't compared. Fewer than k other rows give shorter lists.
    """
    rows = usable_vectors(df, id_col, vector_col)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))

    def tile(queries: pa.Table, others: pa.Table) -> pa.Table:
        asked, ids = queries["id"].to_numpy(), others["id"].to_numpy()
        left, right = matrix(queries["vector"]), matrix(others["vector"]).T
        parts = []
        for i in range(0, len(asked), QUERIES_AT_ONCE):
            scores = left[i : i + QUERIES_AT_ONCE] @ right
            scores[asked[i : i + QUERIES_AT_ONCE, None] == ids] = -np.inf
            for query, row in zip(asked[i : i + QUERIES_AT_ONCE], scores):
                top = best(ids, row, k)
                top = top[row[top] > -np.inf]
                parts.append((np.full(len(top), query), ids[top], row[top].astype(np.int64)))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*parts)))))

    return search_in_tiles(stored(rows, "vectors"), is_query, k, tile, "bigint")


def rotation(size: int, bits: int) -> np.ndarray:
    """A random map of vectors into ``bits`` dimensions that keeps inner products; always the same."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(max(bits, size), size)))[0]


def add_codes(vectors: DataFrame, bits: int = 512) -> DataFrame:
    """Index usable vectors: add ``code``, the packed signs of the rotated vector, its ``norm``, and
    ``aligned``, the cosine between the vector and its code. Zero vectors go."""

    def run(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            sizes = table["size"].to_numpy()
            for size in np.unique(sizes):
                rows = table.filter(pa.array(sizes == size))
                values = matrix(rows["vector"])
                norm = np.sqrt((values**2).sum(axis=1))
                rows, values, norm = rows.filter(pa.array(norm > 0)), values[norm > 0], norm[norm > 0]
                if len(rows):
                    turned = (values / norm[:, None]) @ rotation(size, bits).T
                    code = np.packbits(turned > 0, axis=1)
                    aligned = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
                    added = {"code": pa.array(map(bytes, code), pa.binary()), "norm": pa.array(norm), "aligned": pa.array(aligned)}
                    for name, column in added.items():
                        rows = rows.append_column(name, column)
                    yield from rows.combine_chunks().to_batches()

    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{kind}, code binary, norm double, aligned double")


def nearest_neighbours(
    df: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    bits: int = 512,
    certainty: float = 2.5,
) -> DataFrame:
    """For each query row about the k other rows of the largest inner product, ties to the smaller id.

    Inner products are estimated from one-bit codes of the rotated vectors. Each estimate has an error
    bound of ``certainty`` standard deviations; a candidate is scored exactly unless its upper bound is
    under the k-th highest lower bound. Scores are exact, in double precision; a neighbour is missed only
    where an estimate is further off than its bound. Vectors that are null, zero or not finite take no
    part, and vectors of different length aren't compared.
    """
    index = stored(add_codes(usable_vectors(df, id_col, vector_col), bits), "vector-codes")

    def tile(queries: pa.Table, others: pa.Table) -> pa.Table:
        asked, ids = queries["id"].to_numpy(), others["id"].to_numpy()
        left, right = matrix(queries["vector"]), matrix(others["vector"])
        turn = rotation(left.shape[1], bits)
        packed = np.frombuffer(b"".join(others["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        signs = np.unpackbits(packed, axis=1, count=len(turn)).astype(np.float32) * 2 - 1
        aligned, norm = others["aligned"].to_numpy(), others["norm"].to_numpy()
        factor = (norm / aligned / np.sqrt(len(turn))).astype(np.float32)
        spread = norm * np.sqrt(np.maximum(1 - aligned**2, 0)) / aligned * certainty / np.sqrt(len(turn) - 1)
        lengths = queries["norm"].to_numpy()
        parts = []
        for i in range(0, len(asked), QUERIES_AT_ONCE):
            turned = (left[i : i + QUERIES_AT_ONCE] @ turn.T).astype(np.float32)
            for j, estimate in enumerate((turned @ signs.T) * factor, i):
                bound = spread * lengths[j]
                estimate[ids == asked[j]] = -np.inf
                low = estimate - bound
                least = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
                near = np.flatnonzero((estimate + bound >= least) & (estimate > -np.inf))
                scores = (right[near] * left[j]).sum(axis=1)
                top = best(ids[near], scores, k)
                parts.append((np.full(len(top), asked[j]), ids[near][top], scores[top]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*parts)))))

    return search_in_tiles(index, is_query, k, tile, "double")
