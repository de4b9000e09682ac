import random
from bisect import bisect_left
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forwardbook.llm import jaccard
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def reference_shingles(text: str | None, words_per_shingle: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - words_per_shingle + 1, 1) if words else 0)
    return frozenset(
        tuple(words[start : start + words_per_shingle]) for start in starts
    )


def reference_similar_pairs(
    sets: list[frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    return [
        (left, right)
        for (left, left_set), (right, right_set) in combinations(enumerate(sets), 2)
        if left_set
        and 100 * min(len(left_set), len(right_set))
        >= threshold_pct * max(len(left_set), len(right_set))
        if (100 + threshold_pct) * len(left_set & right_set)
        >= threshold_pct * (len(left_set) + len(right_set))
    ]


def reference_clusters(
    rows: list[tuple], words_per_shingle: int, threshold_pct: int
) -> Counter:
    sets = [reference_shingles(row[1], words_per_shingle) for row in rows]
    labels = list(range(len(rows)))
    for left, right in reference_similar_pairs(sets, threshold_pct):
        labels = [labels[left] if label == labels[right] else label for label in labels]
    min_ids = dict(
        sorted(
            ((label, row[0]) for row, label in zip(rows, labels) if row[0] is not None),
            reverse=True,
        )
    )
    return Counter(
        (row[0], len(shingles), min_ids.get(label))
        for row, shingles, label in zip(rows, sets, labels)
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = [
            f"e{rng.randrange(30)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_near_duplicate_rows() -> list[tuple[int, str]]:
    """Build near-duplicates above and below the threshold, a similarity chain, a shared passage, and short texts."""
    rng = random.Random(1)
    original = generate_text(1, 150)
    texts = [apply_random_edits(original, rng.randrange(1, 6), rng) for _ in range(120)]
    texts += [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, rng.randrange(1, 12))}"
        for seed in range(100, 160)
    ]
    texts += [
        generate_text(seed, rng.randrange(1, 9), vocabulary=2) for seed in range(80)
    ]
    texts += [original.upper(), original.replace(" ", "\n\t"), "É a b c", "é a b c"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_divide_skip_returns_exactly_the_members_meeting_min_count():
    rng = random.Random(2)
    for _ in range(300):
        postings = [
            (sorted(rng.sample(range(30), rng.randrange(1, 30))), rng.randrange(1, 4))
            for _ in range(12)
        ]
        postings.sort(key=lambda entry: len(entry[0]))
        min_counts = np.array([rng.randrange(1, 5) for _ in range(30)]) + rng.randrange(
            20
        )
        eligible = [*sorted(rng.sample(range(30), 20)), 30]
        matches = jaccard.divide_skip(
            postings, min_counts, lambda member: eligible[bisect_left(eligible, member)]
        )
        counts = {
            member: sum(weight for members, weight in postings if member in members)
            for member in eligible[:-1]
        }
        assert list(matches) == [
            (member, count)
            for member, count in counts.items()
            if count >= min_counts[member]
        ]


@pytest.mark.parametrize(
    "words, percent, block_shingles", [(4, 85, 250_000), (4, 85, 1500), (2, 55, 3000)]
)
def test_clusters_match_brute_force(spark, words, percent, block_shingles, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block_shingles)
    monkeypatch.setattr(jaccard, "BROADCAST_ROW_LIMIT", block_shingles - 1500)
    rows = make_near_duplicate_rows()
    clusters = jaccard.group_similar_documents(documents(spark, rows), words, percent)
    assert Counter(map(tuple, clusters.collect())) == reference_clusters(
        rows, words, percent
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 4000)
    rows = make_near_duplicate_rows()
    pairs, membership = jaccard.find_similar_pairs(documents(spark, rows))
    set_ids = {row.doc_id: row.set_id for row in membership.collect()}
    sets = [reference_shingles(text, 5) for _, text in rows]
    expected = {
        (
            *sorted([set_ids[a], set_ids[b]], reverse=True),
            len(sets[a] & sets[b]),
            len(sets[a] | sets[b]),
        )
        for a, b in reference_similar_pairs(sets, 80)
        if sets[a] != sets[b]
    }
    assert len(expected) > 500 and sorted(map(tuple, pairs.collect())) == sorted(
        expected
    )


def test_handles_edge_cases_exact_threshold_and_empty_input(spark, no_docs):
    words = [f"t{i}" for i in range(103)]
    rows = [
        *EDGE_CASE_ROWS,
        (10, " ".join(words)),
        (11, " ".join(words[:88])),
        (12, " ".join(words[19:])),
    ]
    clusters = Counter(
        map(
            tuple,
            jaccard.group_similar_documents(documents(spark, rows), 4, 85).collect(),
        )
    )
    assert clusters == reference_clusters(rows, 4, 85)
    assert {(1, 0, 1), (2, 0, 2), (11, 85, 10), (12, 81, 12)} <= clusters.keys()
    assert jaccard.group_similar_documents(no_docs).collect() == []


def test_similarity_report_matches_brute_force_on_sample_data(
    spark, medium_dir, sample_texts
):
    report = jaccard.similarity_report(spark, medium_dir)
    assert Counter(map(tuple, report.collect())) == reference_clusters(
        list(sample_texts.items()), 4, 85
    )


def test_similarity_report_matches_reference_sql(spark, sample_texts, tmp_path):
    texts = [
        *sample_texts.values(),
        *(text for _, text in make_near_duplicate_rows()),
        None,
        "",
        " \t",
        "Few words",
        "few\vWORDS ",
    ]
    docs = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(docs, tmp_path / "documents.parquet")
    expected = (
        duckdb.connect()
        .register("documents", docs)
        .sql(jaccard.SIMILAR_GROUPS_SQL)
        .fetchall()
    )
    assert sorted(jaccard.similarity_report(spark, str(tmp_path)).collect()) == sorted(
        expected
    )


def test_run_in_passes_partitions_postings_by_shingle(spark, tmp_path):
    rows = [(1, 80, list(range(-40, 40))), (2, 60, list(range(60)))]
    sets = spark.createDataFrame(rows, "set_id long, size long, shingles array<long>")
    posting_counts = []

    def run_pass(postings, _):
        posting_counts.append(postings.count())
        return jaccard.count_unshared_shingles(postings)

    unshared = (
        jaccard.run_in_passes(sets, run_pass, str(tmp_path))
        .groupBy("set_id")
        .sum("unshared")
    )
    assert dict(unshared.collect()) == {1: 40, 2: 20}
    assert posting_counts == [35] * 4
