"""Vector search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import vectors


def table(spark):
    """Made-up vectors: random ones, many copies of one, and unusable ones."""
    draw = np.random.default_rng(8)
    values = draw.normal(size=(700, 24)) / 5
    values[300:450] = values[299]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(900, None), (901, []), (902, [float("nan")] * 24), (903, [0.0] * 24), (904, [None] + [1.0] * 23), (905, [float("inf")] * 24)]
    return spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>"), values


def expected(values, query, k):
    scores = (values * values[query]).sum(axis=1)
    order = [i for i in np.lexsort((np.arange(len(values)), -scores)) if i != query][:k]
    return [(i, scores[i]) for i in order]


def found(df):
    lists = {}
    for r in df.orderBy("query_id", "rank").collect():
        lists.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return lists


def test_exact_products_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 5)
    df, values = table(spark)
    lists, whole = found(vectors.exact_top_k(df, F.col("id") % 50 == 0)), np.floor(values * 256)
    for query in range(0, 700, 50):
        assert lists[query] == expected(whole, query, 5)
    assert set(lists) == set(range(0, 700, 50))


def test_neighbours_reach_the_recall(spark):
    df, values = table(spark)
    lists = found(vectors.nearest_neighbours(df, F.col("id") % 20 == 0))
    assert set(lists) == set(range(0, 700, 20))
    right = sum(len(set(lists[q]) & set(expected(values, q, 20))) for q in lists)
    assert right >= 0.98 * 20 * len(lists)


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.5]), (2, [1.0])], "vec_id long, embedding array<double>")
    for search in (vectors.exact_top_k, vectors.nearest_neighbours):
        assert [r.vec_id for r in search(df, F.col("id") == 0).collect()] == [1]
        assert search(df.where("false"), F.col("id") == 0).count() == 0
