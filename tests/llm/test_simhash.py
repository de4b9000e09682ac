import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from forwardbook.llm import simhash
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints: dict, max_distance: int) -> set[frozenset]:
    cluster_by_id = {doc_id: frozenset([doc_id]) for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            right not in cluster_by_id[left]
            and (fingerprints[left] ^ fingerprints[right]).bit_count() <= max_distance
        ):
            merged = cluster_by_id[left] | cluster_by_id[right]
            cluster_by_id.update(dict.fromkeys(merged, merged))
    return set(cluster_by_id.values())


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert simhash.gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize("max_distance", [0, 3, 5])
def test_index_finds_each_pair_within_hamming_distance_once(monkeypatch, max_distance):
    monkeypatch.setattr(simhash, "FRONTIER_ROWS", 500)
    rng = random.Random(5)
    fingerprints = [0, 2**64 - 1]
    for _ in range(700):
        fingerprints.append(
            rng.choice(fingerprints) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(8)
        )
    leaves = np.array(fingerprints, np.uint64)
    buckets = np.minimum(np.arange(len(leaves)) // 3, 2)
    leaves = leaves[np.lexsort((simhash.gray_rank(leaves), buckets))]

    pair_batches = simhash.search_index(
        simhash.build_index(leaves, buckets), buckets, max_distance
    )
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == [
        (left, right)
        for left, right in combinations(range(len(leaves)), 2)
        if buckets[left] == buckets[right]
        and int(leaves[left] ^ leaves[right]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("bucket_rows, broadcast_limit", [(None, 1000), (25, 50)])
def test_chained_and_dense_near_duplicates_match_brute_force(
    spark, monkeypatch, bucket_rows, broadcast_limit
):
    monkeypatch.setattr(simhash, "BROADCAST_ROW_LIMIT", broadcast_limit)
    words = generate_text(1, 900).split()
    texts = [" ".join(words[start : start + 400]) for start in range(150)]
    texts += [f"{generate_text(2, 150)} ending{i}" for i in range(150)] + [
        generate_text(seed, 30) for seed in range(3, 50)
    ]
    rows = simhash.group_near_duplicates(
        documents(spark, list(enumerate(texts))), bucket_rows=bucket_rows
    ).collect()

    fingerprints = {row.doc_id: row.fingerprint % 2**64 for row in rows}
    clusters = {
        frozenset(other.doc_id for other in rows if other.component == row.component)
        for row in rows
    }
    assert (
        clusters == reference_clusters(fingerprints, 3)
        and max(map(len, clusters)) > 100
    )


def test_connected_components_labels_long_chain_with_min_node(spark):
    nodes = random.Random(1).sample(range(-200, 200), 100)
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "node long, other long",
    )
    assert sorted(simhash.find_connected_components(edges).collect()) == [
        (node, min(nodes)) for node in sorted(nodes)[1:]
    ]


def test_handles_edge_cases_and_empty_input(awkward_docs, no_docs):
    rows = simhash.group_near_duplicates(awkward_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == {
        doc_id: reference_simhash(text) for doc_id, text, _ in EDGE_CASE_ROWS
    }
    deduplicated = simhash.drop_near_duplicates(awkward_docs)
    assert deduplicated.columns == awkward_docs.columns
    assert sorted((row.doc_id for row in deduplicated.collect()), key=str) == [
        -7,
        1,
        4,
        2**62,
        None,
    ]
    assert simhash.drop_near_duplicates(no_docs).collect() == []


def test_near_duplicate_report_on_sample_data(spark, medium_dir, sample_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in sample_texts.items()
    }
    assert sorted(simhash.near_duplicate_report(spark, medium_dir).collect()) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(cluster))
        for cluster in reference_clusters(fingerprints, 3)
        for doc_id in cluster
    )


def test_duplicates_across_partitions_share_a_component(spark):
    texts = [
        generate_text(1, 3000),
        generate_text(1, 3000) + " and five more words here",
        generate_text(2, 50),
    ]
    docs = documents(
        spark, [(doc_id, texts[doc_id % 3]) for doc_id in range(90)]
    ).repartition(7)
    rows = simhash.group_near_duplicates(docs).collect()
    assert sorted(row.doc_id for row in rows) == list(range(90))
    assert len({row.fingerprint for row in rows}) == 3
    assert (
        len({row.component for row in rows})
        == len({(row.doc_id % 3 == 2, row.component) for row in rows})
        == 2
    )
