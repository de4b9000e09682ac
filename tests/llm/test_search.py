import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forwardbook.llm import search


def collect_top_k(spark, queries, items, k, **options):
    queries = spark.createDataFrame(queries, "query_id long, vector array<long>")
    items = spark.createDataFrame(
        [(*item, "extra") for item in items],
        "vec_id long, vector array<long>, band string",
    )
    return sorted(search.top_inner_products(queries, items, k, **options).collect())


def reference_top_k(queries, items, k):
    rows = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, item)), vec_id)
            for vec_id, item in items
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(rows)


@pytest.mark.parametrize("k", [1, 20])
def test_pruned_search_matches_brute_force_with_skewed_norms_and_ties(
    spark, monkeypatch, k
):
    monkeypatch.setattr(search, "STRIP_ROWS", 16)
    rng = np.random.default_rng(k)
    vectors = (
        rng.normal(size=(900, 12))
        * 0.7 ** np.arange(12)
        * rng.lognormal(2, 1, size=(900, 1))
    )
    vectors[::3] = vectors[1] * 4
    vectors[::50] = 0
    items = list(enumerate(vectors.astype(int).tolist()))
    assert collect_top_k(
        spark, items[::10], items, k, block_rows=100
    ) == reference_top_k(items[::10], items, k)


def test_scores_are_exact_beyond_float_precision(spark):
    items = [(1, [2**31, 0]), (2, [2**31, 1]), (3, [2**31, -1])]
    assert collect_top_k(spark, [(0, [2**30, 1])], items, 2) == [
        (0, 1, 2, 2**61 + 1),
        (0, 2, 1, 2**61),
    ]


def test_high_dimensional_outliers_are_scored_without_truncation(spark):
    rng = np.random.default_rng(0)
    dims = [60_000, 50_000, 50_000, *[4] * 300]
    items = [
        (vec_id, rng.integers(-9, 10, dim).tolist()) for vec_id, dim in enumerate(dims)
    ]
    assert collect_top_k(spark, items[:5], items, 303) == reference_top_k(
        items[:5], items, 303
    )
    assert collect_top_k(spark, items[:5], items, 1) == reference_top_k(
        items[:5], items, 1
    )


def test_handles_edge_cases_and_empty_input(spark):
    items = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, None),
        (3, [None, 9]),
        (None, [9, 9]),
        (4, [-3]),
        (5, []),
    ]
    queries = [(0, [1, 1, 7]), (0, [1, 1, 7]), (2, None), (5, [])]
    assert collect_top_k(spark, queries, items, 20) == [
        (0, 1, 1, 3),
        (0, 2, 5, 0),
        (0, 3, 4, -3),
        (5, 1, 1, 0),
        (5, 2, 4, 0),
    ]
    assert (
        collect_top_k(spark, queries, [], 20)
        == collect_top_k(spark, [], items, 20)
        == []
    )


def test_report_matches_reference_sql_with_non_finite_values(
    spark, medium_dir, tmp_path
):
    sample = pq.read_table(
        f"{medium_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    invalid = [
        None,
        *([value] + [1.0] * 63 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    embeddings = pa.concat_tables(
        [sample, pa.table([[-20, -40, -60, -80, -100], invalid], schema=sample.schema)]
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    expected = (
        duckdb.connect()
        .register("embeddings", embeddings)
        .sql(search.NEAREST_EMBEDDINGS_SQL)
        .fetchall()
    )
    assert sorted(search.nearest_embeddings(spark, str(tmp_path)).collect()) == sorted(
        expected
    )
