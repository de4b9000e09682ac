import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stddev
from tokenizers import Tokenizer

from forwardbook.llm import layout
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

WEIGHTS_SCHEMA = "source string, weight double"


def group_rows_by(rows, key: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def get_shard_sizes(rows) -> list[int]:
    for group in group_rows_by(rows, "shard").values():
        assert sorted(row.slot for row in group) == list(range(len(group)))
    return sorted(
        sum(row.size for row in group)
        for group in group_rows_by(rows, "shard").values()
    )


@pytest.mark.parametrize(
    "shards, expected",
    [(2, [14, 16]), (3, [8, 11, 11]), (1, [30]), (7, [4, 5, 6, 7, 8])],
)
def test_karmarkar_karp_matches_textbook_partitions(shards, expected):
    sizes, totals = [8, 7, 6, 5, 4], Counter()
    for size, shard in zip(sizes, layout.karmarkar_karp_partition(sizes, [0] * shards)):
        totals[shard] += size
    assert sorted(totals.values()) == expected


@pytest.mark.parametrize("shards", [2, 5, 16])
def test_karmarkar_karp_matches_naive_pairwise_merging(shards):
    rng = random.Random(shards)
    sizes, loads = (
        [rng.randrange(10**12) for _ in range(count)] for count in (200, shards)
    )
    partitions = [sorted(loads), *([0] * (shards - 1) + [size] for size in sizes)]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda parts: parts[-1] - parts[0]
        )
        partitions.append(sorted(map(sum, zip(left, reversed(right)))))
    for size, shard in zip(sizes, layout.karmarkar_karp_partition(sizes, loads)):
        loads[shard] += size
    assert sorted(loads) == partitions[0]


def test_split_quotas_matches_covariance_of_random_shuffle(spark):
    quotas = [6400, 4800, 1600]
    allocations = layout.split_quotas(
        spark.createDataFrame(list(enumerate(quotas)), "source_no int, blocks long"),
        8,
        0,
    )
    split_counts = np.zeros((256, 3))
    for row in allocations.collect():
        split_counts[row.shard, row.source_no] = row.blocks
    blocks = np.repeat([0, 1, 2], quotas)
    rng = np.random.default_rng(0)
    shuffled = np.concatenate(
        [rng.permutation(blocks).reshape(256, 50) for _ in range(20)]
    )
    shuffled_counts = np.stack(
        [(shuffled == source).sum(axis=1) for source in range(3)], axis=1
    )
    assert np.cov(split_counts.T) == pytest.approx(
        np.cov(shuffled_counts.T), rel=0.25, abs=1
    )


def test_oversized_duplicate_group_leaves_other_shards_balanced(spark):
    rng = random.Random(1)
    texts = [f"{i} " + "x" * int(rng.lognormvariate(5, 1)) for i in range(2000)] + [
        "copy " * 50
    ] * 1000
    docs = documents(spark, list(enumerate(texts)))
    rows = layout.assign_shards(docs, shards=8, block_groups=300).collect()

    *others, largest = get_shard_sizes(rows)
    assert (
        largest == 251_000
        and len(others) == 7
        and others[-1] - others[0] < 0.002 * others[0]
    )
    assert sorted(
        layout.assign_shards(docs.repartition(5), shards=8, block_groups=300).collect()
    ) == sorted(rows)


def test_shard_imbalance_does_not_accumulate_across_blocks(spark):
    rng = random.Random(2)
    docs = documents(
        spark,
        [
            (doc_id, f"{doc_id:04}" + "x" * rng.randrange(12, 250))
            for doc_id in range(6000)
        ],
    )
    single_block, multi_block = (
        get_shard_sizes(layout.assign_shards(docs, 4, size).collect())
        for size in (6000, 150)
    )
    assert (
        single_block[-1] - single_block[0] <= 1
        and multi_block[-1] - multi_block[0] <= 1
    )


def test_write_shards_preserves_all_rows(spark, awkward_docs, no_docs, tmp_path):
    layout.write_shards(awkward_docs, str(tmp_path / "shards"), shards=3)
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row[:3] for row in rows) == Counter(EDGE_CASE_ROWS)
    shard_by_id = {row.doc_id: row.shard for row in rows}
    assert shard_by_id[1] == shard_by_id[2] and shard_by_id[4] == shard_by_id[5]
    assert layout.assign_shards(no_docs).collect() == []


def test_shard_report_on_sample_data(spark, medium_dir, sample_texts):
    rows = sorted(layout.shard_report(spark, medium_dir).collect())
    encoded = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    assert [row[:3] for row in rows] == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert len({(encoded[row.doc_id], row.shard) for row in rows}) == len(
        set(encoded.values())
    )
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 16 and shard_sizes[-1] - shard_sizes[0] < 50


@pytest.mark.parametrize(
    "population, marked, drawn",
    [(20, 7, 10), (10, 9, 8), (5, 5, 2), (9, 4, 0), (900, 300, 450)],
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, drawn):
    params = [lit(size).cast("long") for size in (population, marked, drawn)]
    observed = dict(
        spark.range(4000)
        .groupBy(layout.sample_hypergeometric(*params, col("id")))
        .count()
        .collect()
    )
    for count in range(drawn + 1):
        expected = (
            4000
            * math.comb(marked, count)
            * math.comb(population - marked, drawn - count)
        )
        expected /= math.comb(population, drawn)
        assert abs(observed.pop(count, 0) - expected) <= 4 * math.sqrt(expected) + (
            expected > 0
        )
    assert not observed


def test_split_quotas_assigns_each_draw_once_and_balances_shards(spark):
    quotas = {1: 1000, 2: 0, 3: 1, 4: 333}
    rows = layout.split_quotas(
        spark.createDataFrame(quotas.items(), "source_no int, blocks long"), 7, seed=1
    ).collect()
    draws = [
        (row.source_no, row.first_draw + offset)
        for row in rows
        for offset in range(row.blocks)
    ]
    assert sorted(draws) == [
        (source, draw) for source, quota in quotas.items() for draw in range(quota)
    ]
    by_shard = group_rows_by(rows, "shard")
    assert by_shard.keys() == set(range(128))
    assert {sum(row.blocks for row in group) for group in by_shard.values()} == {10, 11}


def test_split_quotas_scales_to_millions_of_blocks(spark):
    quotas = {1: 60_000_000, 2: 30_000_001, 3: 5}
    quotas_df = spark.createDataFrame(quotas.items(), "source_no int, blocks long")
    allocations = layout.split_quotas(quotas_df, 8, seed=1).cache()
    assert dict(allocations.groupBy("source_no").sum("blocks").collect()) == quotas
    # Each shard samples about 350,000 blocks, a third from source 2, giving a standard deviation of about 280.
    assert allocations.filter(col("source_no") == 2).agg(stddev("blocks")).first()[
        0
    ] == pytest.approx(279.5, rel=0.15)


def test_mix_redistributes_quota_of_exhausted_sources(spark):
    sources = ["small"] * 10 + ["large"] * 60 + [None] * 25 + ["unlisted"] * 5
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    weights = spark.createDataFrame(
        [("small", 3.0), ("large", 1.0), (None, 2.0)], WEIGHTS_SCHEMA
    )
    mix = layout.plan_mix(docs, weights, block_words=20)

    # Of 1,500 words, the "small" quota of 750 is capped at 200, then the null source's 867 at 500, leaving 800.
    targets = {sources[row.doc_id]: row.target for row in mix.documents.collect()}
    assert targets == {"small": 200, None: 500, "large": 800, "unlisted": 0}
    mixed = layout.apply_mix(docs, mix)
    assert mixed.columns == docs.columns
    assert Counter(row.source for row in mixed.collect()) == {
        "small": 20,
        None: 50,
        "large": 80,
    }

    draws = sorted(mix.draws.collect())
    for group in group_rows_by(draws, "shard").values():
        assert sorted(row.position for row in group) in (
            list(range(8)),
            list(range(10)),
        )
    assert (
        sorted(
            layout.plan_mix(
                docs.repartition(5), weights, block_words=20
            ).draws.collect()
        )
        == draws
    )


def test_mix_handles_edge_cases_and_empty_input(awkward_docs, no_docs):
    mix = layout.plan_mix(
        awkward_docs, layout.assign_cyclic_weights(awkward_docs), size_ratio=5
    )
    doc_counts = Counter(
        row.doc_id for row in layout.apply_mix(awkward_docs, mix).collect()
    )
    assert doc_counts == dict.fromkeys([4, 5, None, -7, 2**62], 2)
    assert (
        layout.plan_mix(no_docs, layout.assign_cyclic_weights(no_docs)).draws.collect()
        == []
    )


def test_mix_report_on_sample_data_meets_targets_without_python_udfs(
    spark, medium_dir, sample_texts, capsys
):
    report = layout.mix_report(spark, medium_dir)
    rows = sorted(
        report.join(
            spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id"
        ).collect()
    )
    assert [row[:2] for row in rows] == [
        (doc_id, len(text.encode().split())) for doc_id, text in sample_texts.items()
    ]
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)

    by_source = sorted(group_rows_by(rows, "source").items())
    capacities = np.array(
        [2 * sum(row.size for row in group) for _, group in by_source]
    )
    weights = np.resize([3, 1, 2], len(capacities))
    targets = np.zeros(len(capacities))
    for _ in capacities:
        active_weights = weights * (targets < capacities)
        unallocated = 0.75 * capacities.sum() - targets.sum()
        targets = np.minimum(
            targets + unallocated * active_weights / active_weights.sum(), capacities
        )
    for (_, group), target in zip(by_source, targets):
        assert group[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )
    report.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("buckets", [1, 2, 4, 20])
def test_bucket_boundaries_minimize_padding(buckets):
    rng = np.random.default_rng(buckets)
    for _ in range(20):
        lengths, counts = np.sort(rng.choice(200, 11, replace=False)) + 1, rng.integers(
            1, 50, 11
        )

        def count_padded_tokens(boundaries):
            return np.array(boundaries)[np.searchsorted(boundaries, lengths)] @ counts

        optimum = min(
            count_padded_tokens([*inner, lengths[-1]])
            for inner in combinations(lengths[:-1], min(buckets, 11) - 1)
        )
        actual = layout.find_optimal_boundaries(lengths, counts, buckets)
        assert len(actual) <= buckets and count_padded_tokens(actual) == optimum


def assert_valid_batches(rows, token_budget: int, max_buckets: int) -> None:
    batches = group_rows_by([row for row in rows if row.n_tokens], "batch_id")
    boundaries = {row.padded_length for row in rows if row.n_tokens}
    assert batches.keys() == set(range(len(batches))) and len(boundaries) <= max_buckets
    num_partial_batches = 0
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert all(
            length == min(size for size in boundaries if size >= row.n_tokens)
            for row in batch
        )
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert length * len(batch) <= token_budget
        num_partial_batches += length * (len(batch) + 1) <= token_budget
    assert num_partial_batches <= len(boundaries)


def test_batches_preserve_all_words_of_each_row(awkward_docs, no_docs):
    batches = layout.plan_batches(
        awkward_docs, max_length=100, buckets=3, token_budget=450
    )
    rows = layout.with_sequence_texts(awkward_docs, batches).collect()
    assert_valid_batches(rows, 450, 3)
    words = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.first_token):
        words[row.doc_id, row.copy] += row.text.split()
    assert Counter(
        (doc_id, *doc_words) for (doc_id, _), doc_words in words.items()
    ) == Counter((doc_id, *(text or "").split()) for doc_id, text, _ in EDGE_CASE_ROWS)
    assert {row.doc_id for row in rows if row.batch_id is None} == {1, 2, 3}
    assert layout.plan_batches(no_docs).collect() == []


def test_plan_batches_with_custom_token_count(spark):
    docs = documents(
        spark, list(enumerate(["x" * size for size in (1, 2, 2, 3, 7, 8, 11)]))
    )
    batches = layout.plan_batches(
        docs, F.length("text"), max_length=8, buckets=2, token_budget=16
    ).collect()
    # The 11-token text splits into 8 and 3. Boundaries (3, 8) add 5 padding tokens, while (2, 8) would add 12.
    assert Counter((row.batch_id, row.padded_length) for row in batches) == {
        (0, 3): 5,
        (1, 8): 2,
        (2, 8): 1,
    }


def test_batch_report_on_sample_data(spark, medium_dir, sample_texts):
    rows = layout.batch_report(spark, medium_dir).collect()
    assert_valid_batches(rows, 65_536, 16)
    token_counts = {
        doc_id: sum(row.n_tokens for row in group)
        for doc_id, group in group_rows_by(rows, "doc_id").items()
    }
    assert token_counts == {
        doc_id: len(text.encode().split()) for doc_id, text in sample_texts.items()
    }
    assert sum(row.padded_length for row in rows) < 1.15 * sum(token_counts.values())


def test_duplicates_across_partitions_are_preserved_and_share_a_shard(spark):
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 3 else 0, 20))
        for doc_id in range(300)
    ]
    assignments = layout.assign_shards(
        documents(spark, rows).repartition(7), shards=4
    ).collect()
    assert sorted(row.doc_id for row in assignments) == list(range(300))
    assert len({row.shard for row in assignments if row.doc_id % 3 == 0}) == 1


def test_mix_is_unchanged_when_sources_exceed_broadcast_limit(
    awkward_docs, monkeypatch
):
    weights = layout.assign_cyclic_weights(awkward_docs)
    broadcast_draws = sorted(layout.plan_mix(awkward_docs, weights).draws.collect())
    monkeypatch.setattr(layout, "BROADCAST_ROW_LIMIT", 0)
    assert (
        sorted(layout.plan_mix(awkward_docs, weights).draws.collect())
        == broadcast_draws
    )


def test_duplicate_rows_are_numbered_consecutively_across_runs(spark, monkeypatch):
    monkeypatch.setattr(layout, "COPIES_PER_RUN", 4)
    batches = layout.plan_batches(
        documents(spark, [(1, "a b")] * 9 + [(2, "c")] * 4)
    ).collect()
    assert sorted((row.doc_id, row.copy) for row in batches) == [
        (1, n) for n in range(9)
    ] + [(2, n) for n in range(4)]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR names no folder of tokenizers",
)
@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (9, "it ends with <|endoftext|>", "a")], []]
)
def test_token_batches_decode_to_original_texts(spark, rows):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    pad_id = tokenizer.token_to_id("<|endoftext|>")
    batches = layout.build_token_batches(
        documents(spark, rows), path, pad_id, 128, buckets=3, token_budget=1000
    ).collect()
    assert sorted(batch.batch_id for batch in batches) == list(range(len(batches)))
    for batch in batches:
        assert {len(sequence.input_ids) for sequence in batch.sequences} == {
            batch.padded_length
        }
        assert len(batch.sequences) * batch.padded_length <= 1000

    tokens_by_doc = defaultdict(list)
    for sequence in sorted(
        (row for batch in batches for row in batch.sequences),
        key=lambda row: row.first_token,
    ):
        assert set(sequence.input_ids[sequence.n_tokens :]) <= {pad_id}
        tokens_by_doc[sequence.doc_id, sequence.copy] += sequence.input_ids[
            : sequence.n_tokens
        ]
    decoded = Counter(
        (doc_id, tokenizer.decode(token_ids))
        for (doc_id, _), token_ids in tokens_by_doc.items()
    )
    assert decoded == Counter((doc_id, text) for doc_id, text, _ in rows if text)
