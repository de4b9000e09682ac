import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from forwardbook.llm.fingerprints import (
    fingerprint_report,
    estimate_similarity,
    compute_weighted_fingerprints,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def generalised_jaccard(left_text: str, right_text: str) -> float:
    left = Counter(left_text.lower().split())
    right = Counter(right_text.lower().split())
    return (left & right).total() / (left | right).total() if left or right else 1.0


def test_estimated_similarity_approximates_generalised_jaccard(spark):
    pairs = [
        ("a", "a " * 10),
        ("a a b", "a b b"),
        ("a " * 1000 + generate_text(1, 300), "a " * 300 + generate_text(1, 300)),
        (generate_text(2, 600, vocabulary=40), generate_text(3, 300, vocabulary=40)),
        (generate_text(4, 400), generate_text(4, 320) + " " + generate_text(5, 80)),
        ("B  a\tb", "a b b"),
        ("x y z", "u v w"),
    ]
    docs = documents(spark, list(enumerate(text for pair in pairs for text in pair)))
    fingerprints = dict(compute_weighted_fingerprints(docs, bands=256).collect())
    df = spark.createDataFrame(
        [(fingerprints[2 * i], fingerprints[2 * i + 1]) for i in range(len(pairs))],
        ["a", "b"],
    )
    for pair, (estimate,) in zip(
        pairs, df.select(estimate_similarity(col("a"), col("b"))).collect()
    ):
        exact = generalised_jaccard(*pair)
        assert estimate == pytest.approx(
            exact, abs=4 * math.sqrt(exact * (1 - exact) / 4096) + 1e-3
        )


def test_candidate_pruning_does_not_change_fingerprints(spark):
    docs = documents(
        spark,
        [
            (seed, generate_text(seed, 100 * seed, vocabulary=seed**2))
            for seed in range(1, 40)
        ],
    )
    pruned = sorted(compute_weighted_fingerprints(docs).collect())
    assert (
        sorted(compute_weighted_fingerprints(docs, bid_ceiling=math.inf).collect())
        == pruned
    )


def test_handles_edge_cases_and_empty_input(awkward_docs, no_docs):
    fingerprints = dict(compute_weighted_fingerprints(awkward_docs).collect())
    assert fingerprints.keys() == {doc_id for doc_id, _, _ in EDGE_CASE_ROWS}
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3]
        and fingerprints[4] == fingerprints[5]
        and len(set(fingerprints.values())) == 5
    )
    assert compute_weighted_fingerprints(no_docs).collect() == []


def test_report_on_sample_data_uses_no_python_udfs(
    spark, medium_dir, sample_texts, capsys
):
    report = fingerprint_report(spark, medium_dir)
    fingerprints = dict(report.collect())
    assert fingerprints.keys() == sample_texts.keys()
    assert len(
        {(text, fingerprints[doc_id]) for doc_id, text in sample_texts.items()}
    ) == len(set(sample_texts.values()))
    report.explain()
    assert "Python" not in capsys.readouterr().out
