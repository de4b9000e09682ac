"""Training data layout: size-balanced shards, weighted source mixing, and padded batches.

All three jobs plan on one narrow metadata row per document. Text is shuffled only when a plan is applied.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    crc32,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    make_valid_utf8,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from tokenizers import Tokenizer

from forwardbook.llm.texts import (
    NUM_JOIN_SALTS,
    SPACE,
    WORD,
    document_key,
    join_documents,
)
from forwardbook.sources.store import BROADCAST_ROW_LIMIT, ensure_checkpoint_dir

# Duplicates of a row are numbered in chunks of this size, which are distributed across tasks.
COPIES_PER_RUN = 1 << 14


def with_shuffled_offset(
    rows: DataFrame, group: str, hash_cols: list[str], amount: Column, seed: int = 0
) -> DataFrame:
    """Order each ``group`` by a seeded hash of ``hash_cols`` and add each row's starting ``offset``.

    The offset is the exclusive prefix sum of ``amount``. A single window per group would send a large group to one
    task, so groups are split into stripes by the leading hash bits and only the stripe totals are combined. The
    result does not depend on the number of stripes. ``rows`` is read twice.
    """
    stripe_bits = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length(), 8
    )
    striped = rows.withColumn("lot", xxhash64(lit(seed), *hash_cols))
    striped = striped.withColumn("stripe", shiftright("lot", 64 - stripe_bits))

    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stripe_end = F.sum("total").over(
        running_window.partitionBy(group).orderBy("stripe")
    )
    stripe_offsets = (
        striped.groupBy(group, "stripe")
        .agg(F.sum(amount).alias("total"))
        .select(group, "stripe", (stripe_end - col("total")).alias("stripe_start"))
    )
    row_end = F.sum(amount).over(
        running_window.partitionBy(group, "stripe").orderBy("lot", *hash_cols)
    )
    return striped.join(stripe_offsets, [group, "stripe"]).select(
        *rows.columns, (col("stripe_start") + row_end - amount).alias("offset")
    )


def karmarkar_karp_partition(sizes: list[int], loads: list[int]) -> list[int]:
    """Assign each item to a shard by Karmarkar-Karp differencing, given the existing shard ``loads``.

    Each item starts as its own partial partition, and the loads together form one more. The two with the largest
    spread are merged, pairing the largest subset of one with the smallest of the other, until only one remains.
    """
    shards = len(loads)
    # A subset is stored as (size, lowest member index). Indices below ``shards`` represent the shards themselves.
    parent = list(range(shards + len(sizes)))

    def make_heap_entry(subsets: list[tuple[int, int]]) -> tuple:
        subsets.sort(reverse=True)
        min_size = subsets[-1][0] if len(subsets) == shards else 0
        return min_size - subsets[0][0], subsets

    heap = [make_heap_entry([(size, shards + item)]) for item, size in enumerate(sizes)]
    heap.append(make_heap_entry([(load, shard) for shard, load in enumerate(loads)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, left), (_, right) = heapq.heappop(heap), heapq.heappop(heap)
        # Empty subsets are not stored. They pair with the other side's largest subsets, which carry over unchanged.
        merged = left[: shards - len(right)] + right[: shards - len(left)]
        for i in range(shards - len(right), len(left)):
            (left_size, left_member), (right_size, right_member) = (
                left[i],
                right[shards - 1 - i],
            )
            parent[max(left_member, right_member)] = min(left_member, right_member)
            merged.append((left_size + right_size, min(left_member, right_member)))
        heapq.heappush(heap, make_heap_entry(merged))

    for member in range(shards, len(parent)):
        parent[member] = parent[parent[member]]
    return parent[shards:]


def assign_shards(
    docs: DataFrame, shards: int = 16, block_groups: int = 20_000
) -> DataFrame:
    """Assign each row of ``docs`` to one of ``shards`` byte-balanced shards, co-locating identical texts.

    The result has ``doc_id``, ``document_key``, ``size`` (the text's UTF-8 bytes plus a separator),
    ``text_crc32``, ``shard`` and ``slot``, the zero-based row index within the shard. Null text is treated as empty.
    Ids may be null, and each duplicate row gets its own slot. The result is deterministic. A duplicate group larger
    than the average shard gets a dedicated shard, and the remaining shards are balanced among themselves. Extra
    columns are ignored regardless of name, and empty input returns no rows.

    Differencing processes the largest items first. To parallelize it, groups are processed in size tiers, largest
    first. Each tier is split into blocks of about ``block_groups`` groups, and each block is differenced against
    its share of the current imbalance, so later tiers correct the imbalance left by earlier ones. One block of the
    last tier is deferred. The assignments of all other blocks enter its differencing as one partial partition, so
    their residuals cancel out instead of growing with the number of blocks.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text_bytes = coalesce("text", lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        document_key().alias("document_key"),
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(sha2(text_bytes, 256)).alias("digest"),
        (spark_partition_id() % NUM_JOIN_SALTS).alias("salt"),
    ).checkpoint()
    groups = rows.groupBy("digest").agg(
        F.sum("size").alias("bytes"), collect_set("salt").alias("salts")
    )
    groups = groups.withColumn("tier", floor(log2("bytes") / 4)).checkpoint()

    # Each tier spans a 16x size range, so there are at most 16 tiers to collect. Tiers with few groups share a block.
    passes = []
    for tier in sorted(
        groups.groupBy("tier").agg(F.count("*"), F.sum("bytes")).collect(), reverse=True
    ):
        if (
            not passes
            or sum(count for _, count, _ in [*passes[-1], tier]) > block_groups
        ):
            passes.append([])
        passes[-1].append(tier)

    empty_assignments = groups.select(
        "digest", "bytes", "salts", lit(None).cast("int").alias("shard")
    ).limit(0)

    def assign_blocks(
        blocks: DataFrame, total_bytes: int | None, loads: list[int]
    ) -> DataFrame:
        def assign_block(block: pa.Table) -> pa.Table:
            block = block.select(["digest", "bytes", "salts"]).sort_by("digest")
            sizes = block["bytes"].to_pylist()
            block_bytes, min_load = sum(sizes), min(loads)
            scaled_loads = [
                (load - min_load) * block_bytes // (total_bytes or block_bytes)
                for load in loads
            ]
            return block.append_column(
                "shard",
                pa.array(karmarkar_karp_partition(sizes, scaled_loads), pa.int32()),
            )

        return (
            blocks.groupBy("block")
            .applyInArrow(assign_block, empty_assignments.schema)
            .checkpoint()
        )

    # Each step is (blocks, total bytes used to prorate the imbalance). The deferred block gets the full imbalance.
    steps = []
    for tier_stats in passes:
        tiers, counts, sizes = zip(*tier_stats)
        block_count = math.ceil(sum(counts) / block_groups)
        blocks = groups.filter(col("tier").isin(*tiers))
        blocks = blocks.withColumn("block", pmod(xxhash64("digest"), lit(block_count)))
        if tier_stats is passes[-1] and block_count > 1:
            steps += [
                (blocks.filter(col("block") > 0), sum(sizes)),
                (blocks.filter(col("block") == 0), None),
            ]
        else:
            steps.append((blocks, sum(sizes)))

    loads = [0] * shards
    assignments = [empty_assignments]
    for blocks, total_bytes in steps:
        assignments.append(assign_blocks(blocks, total_bytes, loads))
        for shard, added_bytes in (
            assignments[-1].groupBy("shard").sum("bytes").collect()
        ):
            loads[shard] += added_bytes

    # Replicate each group's assignment per salt so that a heavily duplicated text does not skew the join.
    shard_lookup = reduce(DataFrame.unionByName, assignments).select(
        "digest", "shard", explode("salts").alias("salt")
    )
    sharded = (
        rows.join(shard_lookup, ["digest", "salt"]).drop("digest", "salt").checkpoint()
    )
    return with_shuffled_offset(
        sharded, "shard", ["document_key"], lit(1)
    ).withColumnRenamed("offset", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write ``docs`` as Parquet to the new directory ``path``, partitioned by shard and sorted by slot."""
    (
        join_documents(
            assign_shards(docs, shards).select("document_key", "shard", "slot"), docs
        )
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot in a 16-shard layout.

    ``law`` records the sharding strategy, balancing by bytes. It does not support adding shards incrementally, so
    ``grown_shard`` is null.
    """
    return assign_shards(
        spark.read.parquet(f"{data_dir}/documents.parquet"), shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    ``documents`` has one row per document: doc_id, document_key, size, source_size and its source's target.
    ``draws`` has one row per sampled occurrence: document_key, epoch, shard and position within the shard.
    """

    documents: DataFrame
    draws: DataFrame


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample a seeded hypergeometric count for ``draws`` items from a ``population`` containing ``successes``.

    Uses the Gumbel-max trick: scan the possible counts, update the log-probability incrementally, and take the
    argmax after adding Gumbel noise. By Hoeffding's bound, counts outside the scan have a probability below 1e-21.
    """
    mean = successes * (draws / population)
    max_deviation = 5 * sqrt(least(successes, draws))
    min_count = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    max_count = least(successes, draws, ceil(mean + max_deviation))

    def update_argmax(acc: Column, count: Column) -> Column:
        noise = -log(
            -log((shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) * 2.0**-52)
        )
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (population - successes - draws + count + 1)
        )
        peak = greatest(
            acc.peak,
            struct((acc.log_odds + noise).alias("height"), count.alias("count")),
        )
        return struct(
            (acc.log_odds + log(pmf_ratio)).alias("log_odds"), peak.alias("peak")
        )

    initial_peak = struct(lit(-math.inf).alias("height"), min_count.alias("count"))
    initial_state = struct(lit(0.0).alias("log_odds"), initial_peak.alias("peak"))
    return aggregate(
        F.sequence(min_count, max_count),
        initial_state,
        update_argmax,
        lambda acc: acc.peak["count"],
    )


def split_quotas(quotas: DataFrame, depth: int, seed: int) -> DataFrame:
    """Distribute ``quotas`` (source_no, blocks) across 2 ** ``depth`` shards, as if all blocks had been shuffled.

    Each node of a binary tree passes half of its blocks to each child. The per-source counts are a multivariate
    hypergeometric sample, drawn one source at a time. Blocks are never materialized, and the counts sum exactly to
    each source's quota, with shard totals differing by at most one. Each output row assigns a ``shard`` a
    non-overlapping range of ``blocks`` draws from one source, starting at ``first_draw``.
    """

    def sample_next_source(acc: Column, share: Column) -> Column:
        count = sample_hypergeometric(
            acc.undecided,
            share.blocks,
            acc.wanted,
            xxhash64(lit(seed), "node", share.source_no),
        )
        return struct(
            (acc.undecided - share.blocks).alias("undecided"),
            (acc.wanted - count).alias("wanted"),
            array_append(acc.counts, count).alias("counts"),
        )

    initial_state = struct(
        col("total").alias("undecided"),
        shiftright("total", 1).alias("wanted"),
        array().cast("array<long>").alias("counts"),
    )
    total = aggregate(
        "shares", lit(0).cast("long"), lambda acc, share: acc + share.blocks
    )
    left_counts = aggregate(
        "shares", initial_state, sample_next_source, lambda acc: acc.counts
    )
    left_shares = zip_with(
        "shares", "counts", lambda share, count: share.withField("blocks", count)
    )
    right_shares = zip_with(
        "shares",
        "counts",
        lambda share, count: share.withField("blocks", share.blocks - count).withField(
            "first_draw", share.first_draw + count
        ),
    )
    children = [
        struct(
            (2 * col("node") + side).alias("node"),
            F.filter(shares, lambda s: s.blocks > 0).alias("shares"),
        )
        for side, shares in enumerate([left_shares, right_shares])
    ]

    root_share = struct("source_no", "blocks", lit(0).cast("long").alias("first_draw"))
    nodes = quotas.filter(col("blocks") > 0).agg(
        lit(1).alias("node"), sort_array(collect_list(root_share)).alias("shares")
    )
    for level in range(1, depth + 1):
        nodes = (
            nodes.withColumn("total", total)
            .withColumn("counts", left_counts)
            .select(inline(array(*children)))
        )
        if level % 6 == 0:
            nodes = nodes.repartition(
                int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                "node",
            )
    return nodes.select((col("node") - 2**depth).alias("shard"), inline("shares"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 1 << 13,
    shard_words: int = 1 << 22,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (doc_id, text, source) that samples sources according to ``weights`` (source, weight).

    The mix targets ``size_ratio`` times the corpus word count. Each source is capped at ``max_epochs`` epochs,
    and any shortfall is redistributed to the others by weight. Documents are never split, so a source
    misses its target by at most half a document. The result is deterministic for a given ``seed``.

    Each source's documents are concatenated in random order, repeated per epoch up to its target, and split into
    blocks of ``block_words``. A splitting tree determines how many blocks each shard gets from each source, a
    permutation selects which ones, and each shard shuffles its own documents. There are at least 16 shards, and
    more if needed to keep them below ``shard_words``. Only the list of sources is processed in a single task.

    Null is a valid source and a valid id. A source without a positive weight has a target of 0. Texts without
    words are never sampled. Rows are deduplicated by id and text. Extra columns are ignored regardless of name,
    and empty input returns an empty mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    word_count = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
    doc_sizes = (
        docs.select(
            "doc_id",
            document_key().alias("document_key"),
            word_count.alias("size"),
            "source",
        )
        .groupBy("doc_id", "document_key", "size")
        .agg(F.min("source").alias("source"))
        .checkpoint()
    )
    mix_words = size_ratio * (doc_sizes.agg(F.sum("size")).first()[0] or 0)

    # Water-filling: sources are exhausted in order of capacity per unit weight. Each gives a candidate level (words
    # per unit weight) for the rest, assuming all earlier sources are exhausted. The true level is the maximum.
    source_weights = weights.groupBy(col("source").alias("weighted")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    capacity = when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0)
    capacity_window = Window.orderBy(try_divide(capacity, "weight"), "source")
    prior_capacity = F.sum(capacity).over(capacity_window) - capacity
    remaining_weight = F.sum("weight").over(
        capacity_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, col("source").eqNullSafe(col("weighted")), "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
        .withColumn("level", try_divide(mix_words - prior_capacity, remaining_weight))
        .select(
            col("source").alias("listed"),
            row_number().over(Window.orderBy("source")).alias("source_no"),
            "source_size",
            least(
                capacity, col("weight") * F.max("level").over(Window.partitionBy())
            ).alias("target"),
        )
        .withColumn("quota", ceil(col("target") / block_words))
        .checkpoint()
    )
    # One source may dominate the corpus, so use a broadcast or salted join to avoid skew.
    join_cond = col("source").eqNullSafe(col("listed"))
    if sources.count() <= BROADCAST_ROW_LIMIT:
        documents = doc_sizes.join(broadcast(sources), join_cond)
    else:
        salted = sources.withColumn(
            "salt", explode(F.sequence(lit(0), lit(NUM_JOIN_SALTS - 1)))
        )
        documents = doc_sizes.join(
            salted,
            join_cond & (col("salt") == pmod(F.hash("document_key"), NUM_JOIN_SALTS)),
        )
    documents = documents.drop("source", "listed", "salt").checkpoint()

    # Assign each document to the block that contains its midpoint.
    midpoint = col("epoch") * col("source_size") + col("offset") + col("size") / 2
    doc_blocks = (
        with_shuffled_offset(
            documents.filter(col("size") > 0),
            "source_no",
            ["document_key"],
            col("size"),
            seed,
        )
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .filter(midpoint < col("target"))
        .select(
            "document_key",
            "epoch",
            "source_no",
            floor(midpoint / block_words).alias("block"),
        )
    )

    # Multiplying by a prime larger than any quota permutes a source's draws, so each block is drawn exactly once.
    depth = math.ceil(math.log2(max(mix_words / shard_words, 16)))
    permuted_draw = col("draw").cast("decimal(18)") * (2**61 - 1) + xxhash64(
        lit(seed), "source_no"
    )
    block_assignments = (
        split_quotas(
            sources.select("source_no", col("quota").alias("blocks")), depth, seed
        )
        .checkpoint()
        .join(sources.select("source_no", "quota"), "source_no")
        .withColumn(
            "draw",
            explode(F.sequence("first_draw", col("first_draw") + col("blocks") - 1)),
        )
        .select(
            "shard",
            "source_no",
            pmod(permuted_draw, "quota").cast("long").alias("block"),
        )
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("epoch", "document_key", lit(seed)), "document_key"
    )
    draws = doc_blocks.join(block_assignments, ["source_no", "block"]).select(
        "document_key",
        "epoch",
        "shard",
        (row_number().over(shard_window) - 1).alias("position"),
    )
    return MixPlan(
        documents.select("doc_id", "document_key", "size", "source_size", "target"),
        draws,
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return each row of ``docs`` once per draw in ``mix``, partitioned by shard and sorted by shuffled position."""
    wrapped_docs = docs.select("doc_id", "text", struct("*").alias("whole_row"))
    return (
        join_documents(mix.draws, wrapped_docs)
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("whole_row.*")
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources of ``docs``, ordered by name with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(cycle))[source_index % len(cycle)])
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard placements for a mix sized at 150% of the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mix = plan_mix(docs, assign_cyclic_weights(docs), size_ratio=1.5, max_epochs=2)
    draw_stats = mix.draws.groupBy("document_key").agg(
        F.count("*").alias("uses"),
        array_join(
            sort_array(collect_list(concat_ws(":", "shard", "position"))), ","
        ).alias("placements"),
    )
    return mix.documents.join(draw_stats, "document_key", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * coalesce("uses", lit(0))).alias("taken"),
        coalesce("placements", lit("")).alias("placements"),
    )


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Return up to ``buckets`` bucket boundaries that minimize padding for a histogram with ascending ``lengths``."""
    buckets = min(buckets, len(lengths))
    prefix_counts = np.append(0, np.cumsum(counts))
    # min_cost[b, n] is the minimum token count, including padding, to cover the n shortest lengths with b buckets.
    min_cost = np.full((buckets + 1, len(lengths) + 1), 2**62)
    min_cost[0, 0] = 0
    backpointers = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, start=1):
        candidate_costs = min_cost[:-1, :end] + length * (
            prefix_counts[end] - prefix_counts[:end]
        )
        min_cost[1:, end], backpointers[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)

    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = backpointers[bucket, end]
    return boundaries[::-1]


def plan_batches(
    docs: DataFrame,
    token_count: Column | None = None,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """Split ``docs`` into sequences and group them into batches of at most ``token_budget`` padded tokens.

    Tokens are words unless ``token_count`` provides a tokenizer's count. Documents longer than ``max_length`` are
    split into multiple sequences rather than truncated. The sequence length histogram, which has at most
    ``max_length`` rows, determines the ``buckets`` padded lengths. Each bucket is shuffled and split into batches,
    of which only the last may be partial.

    The result has one row per sequence: ``doc_id``, ``document_key``, ``copy`` (the index among duplicate rows),
    ``first_token``, ``n_tokens``, ``padded_length``, ``batch_id`` and ``slot``, the last two contiguous from 0. A null
    or empty document has one row with no tokens and no batch. Ids may be null. The result is deterministic for a
    given ``seed``. Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "A batch needs at least one bucket, and room for a sequence of max_length"
        )
    ensure_checkpoint_dir(docs.sparkSession)
    token_count = (
        regexp_count("text", lit(WORD)) if token_count is None else token_count
    )
    sequences = (
        docs.select(
            "doc_id",
            document_key().alias("document_key"),
            greatest(token_count, lit(0)).alias("tokens"),
        )
        .groupBy("doc_id", "document_key", "tokens")
        .count()
        .withColumn(
            "first_copy",
            explode(F.sequence(lit(0), col("count") - 1, lit(COPIES_PER_RUN))),
        )
        .repartition("document_key", "first_copy")
        .withColumn("last_copy", least(col("first_copy") + COPIES_PER_RUN, "count") - 1)
        .withColumn("copy", explode(F.sequence("first_copy", "last_copy")))
        .withColumn("last_token", greatest(col("tokens").cast("long") - 1, lit(0)))
        .withColumn(
            "first_token", explode(F.sequence(lit(0), "last_token", lit(max_length)))
        )
        .withColumn(
            "n_tokens", least(col("tokens") - col("first_token"), lit(max_length))
        )
        .select("doc_id", "document_key", "copy", "first_token", "n_tokens")
        .checkpoint()
    )
    non_empty = sequences.filter(col("n_tokens") > 0)
    lengths, counts = (
        np.array(sorted(non_empty.groupBy("n_tokens").count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )

    boundaries = np.array(
        find_optimal_boundaries(lengths, counts, buckets) or [max_length]
    )
    batch_sizes = token_budget // boundaries
    batch_counts = np.ceil(
        np.bincount(np.searchsorted(boundaries, lengths), counts, len(boundaries))
        / batch_sizes
    )
    first_batch_ids = (np.cumsum(batch_counts) - batch_counts).astype(np.int64)
    padded_length, batch_size, first_batch_id = (
        lit(values.tolist())[col("bucket")]
        for values in (boundaries, batch_sizes, first_batch_ids)
    )

    bucket = F.size(
        F.filter(lit(boundaries.tolist()), lambda boundary: boundary < col("n_tokens"))
    )
    key_cols = ["document_key", "copy", "first_token"]
    batched = with_shuffled_offset(
        non_empty.withColumn("bucket", bucket), "bucket", key_cols, lit(1), seed
    ).select(
        *sequences.columns,
        padded_length.alias("padded_length"),
        (first_batch_id + floor(col("offset") / batch_size)).alias("batch_id"),
        (col("offset") % batch_size).cast("int").alias("slot"),
    )
    empty = sequences.filter(col("n_tokens") == 0).withColumn("padded_length", lit(0))
    return batched.unionByName(empty, allowMissingColumns=True)


def with_sequence_texts(docs: DataFrame, batches: DataFrame) -> DataFrame:
    """Add each sequence's ``text`` and ``n_padding`` to ``batches`` that were planned by word count.

    Documents are split just before the first word of each sequence, so concatenating the sequences reproduces the
    text exactly, including whitespace. Blank text is preserved and null text is treated as empty. Empty input
    returns no rows.
    """
    sequence = struct(*[name for name in batches.columns if name != "document_key"])
    # Group by document so its text is split into words only once, or not at all if it has a single sequence.
    doc_sequences = batches.groupBy("document_key", "copy").agg(
        collect_list(sequence).alias("sequences")
    )
    is_split = F.size("sequences") > 1
    words = when(
        is_split, regexp_extract_all("text", lit(rf"{SPACE}*{WORD}{SPACE}*"), 0)
    )

    def with_text(row: Column) -> Column:
        sequence_words = F.slice(
            "words", (row.first_token + 1).cast("int"), row.n_tokens.cast("int")
        )
        text = when(is_split, array_join(sequence_words, "")).otherwise(
            coalesce("text", lit(""))
        )
        return row.withField("n_padding", row.padded_length - row.n_tokens).withField(
            "text", text
        )

    return (
        join_documents(doc_sequences, docs.select("doc_id", "text"))
        .select("sequences", "text", words.alias("words"))
        .select(inline(transform("sequences", with_text)))
    )


def pack_documents(
    docs: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65536,
) -> DataFrame:
    """Return the sequences of ``docs`` with their text, partitioned by batch and sorted by batch and slot for writing.

    See ``plan_batches`` and ``with_sequence_texts`` for the output columns and edge cases.
    """
    sequences = with_sequence_texts(
        docs, plan_batches(docs, None, max_length, buckets, token_budget)
    )
    # Batch size is bounded by the token budget. Rows without a batch are distributed by hash to avoid skew.
    partition_key = coalesce("batch_id", xxhash64("doc_id", "copy"))
    return sequences.repartition(partition_key).sortWithinPartitions("batch_id", "slot")


def build_token_batches(
    docs: DataFrame,
    tokenizer_path: str,
    pad_id: int,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` and return one row per training batch, as planned by ``plan_batches``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to be accessible from the driver. Each row
    has ``batch_id``, ``padded_length`` and ``sequences`` sorted by ``slot``, each with ``doc_id``, ``copy``,
    ``first_token``, ``n_tokens`` and ``input_ids`` padded with ``pad_id``.

    Every token of every row appears in exactly one batch, so null and empty texts are omitted. Special token
    strings within a text are encoded as plain text. Ids may be null or duplicated, and extra columns are ignored.
    """
    # Safe to broadcast: tokenizer size depends on the vocabulary, not the corpus.
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path).to_str()
    )

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        for texts in batches:
            encodings = (
                tokenizer.encode(text.as_py() or "", add_special_tokens=False)
                for text in texts
            )
            yield pa.array(
                [np.array(encoding.ids, np.int32) for encoding in encodings],
                pa.list_(pa.int32()),
            )

    ensure_checkpoint_dir(docs.sparkSession)
    tokenized = docs.select(
        "doc_id", "text", encode(make_valid_utf8("text")).alias("ids")
    ).checkpoint()
    plan = plan_batches(
        tokenized, F.size("ids"), max_length, buckets, token_budget, seed
    )

    def slice_sequence(start: Column) -> Column:
        return struct(
            start.alias("first_token"),
            F.slice("ids", start + 1, max_length).alias("ids"),
        )

    start_offsets = F.sequence(lit(0), F.size("ids") - 1, lit(max_length))
    sequences = (
        tokenized.filter(F.size("ids") > 0)
        .select(document_key().alias("document_key"), "ids")
        .select("document_key", inline(transform(start_offsets, slice_sequence)))
        .dropDuplicates(["document_key", "first_token"])
    )
    padded_ids = concat(
        "ids", array_repeat(lit(pad_id), col("padded_length") - F.size("ids"))
    )
    batch_entry = struct(
        "slot",
        "doc_id",
        "copy",
        "first_token",
        "n_tokens",
        padded_ids.alias("input_ids"),
    )
    # The token budget bounds the size of each batch's collect_list.
    return (
        plan.join(sequences, ["document_key", "first_token"])
        .groupBy("batch_id", "padded_length")
        .agg(sort_array(collect_list(batch_entry)).alias("sequences"))
    )


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into padded batches and return each sequence's text, padding, batch and slot."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
