"""Near-duplicate detection using SimHash fingerprints and a hierarchical index in Gray code order.

1. Compute a 64-bit fingerprint per text. Fingerprints are deduplicated, so exact copies add no further cost.
2. Assign the distinct fingerprints to buckets of bounded size such that every near-duplicate pair shares one.
3. In each task, sort the buckets by Gray rank, so that neighbours differ in few bits, and build a tree over them.
   Bits shared by all children are stored in their parent. A search accumulates Hamming distance from node to
   node, and prunes a subtree as soon as the maximum distance is exceeded.
4. Reduce the resulting edges to star graphs within the task, then merge those into connected components in Spark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from forwardbook.functions.components import find_connected_components
from forwardbook.functions.groups import with_group_aggregates
from forwardbook.llm.texts import (
    NUM_JOIN_SALTS,
    document_key,
    expand_ranges,
    join_documents,
)
from forwardbook.sources.store import BROADCAST_ROW_LIMIT, ensure_checkpoint_dir

SHINGLE_SEED = 42
FANOUT = 4
# Approximate upper bound on bucket size when fingerprints are unrelated.
USUAL_BUCKET_ROWS = 512
# Maximum fingerprints per bucket, and the approximate size of one index.
INDEX_ROWS = 100_000
# Maximum number of (query, node) pairs evaluated at once.
FRONTIER_ROWS = 250_000


def simhash(shingle_words: int) -> Column:
    """Compute the SimHash of ``text``: each bit is 1 if it is set in over half of the word shingle hashes."""

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        majority_bits = np.zeros((len(texts), 64), bool)
        for row, text in enumerate(texts):
            # On bytes, lower() only affects A to Z and split() only splits on ASCII whitespace.
            words = (text.as_py() or b"").lower().split()
            shingles = map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(shingle_words, len(words)))
                    )
                ),
            )
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
        return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))

    return compute_fingerprints(col("text").cast("binary"))


@dataclass
class IndexLevel:
    """The nodes at one level of the index. ``mask`` selects the bits of ``pattern`` compared at each node."""

    pattern: np.ndarray
    mask: np.ndarray
    last_leaf: np.ndarray
    first_child: np.ndarray | None = None
    child_count: np.ndarray | None = None


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the position of each bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprints = fingerprints ^ (fingerprints >> shift)
    return fingerprints


def build_index(fingerprints: np.ndarray, buckets: np.ndarray) -> list[IndexLevel]:
    """Build one tree per bucket and return the levels, leaves first. Input must be sorted by bucket and Gray rank."""
    levels = [
        IndexLevel(
            fingerprints, ~np.zeros_like(fingerprints), np.arange(len(fingerprints))
        )
    ]
    while len(buckets) > buckets[-1] + 1:
        children = levels[-1]
        position_in_bucket = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
        starts = np.flatnonzero(position_in_bucket % FANOUT == 0)
        counts = np.diff(starts, append=len(buckets))
        ones = np.bitwise_and.reduceat(children.pattern & children.mask, starts)
        zeros = np.bitwise_and.reduceat(~children.pattern & children.mask, starts)
        # Bits shared by all children are compared once, in their parent.
        children.mask = children.mask & ~np.repeat(ones | zeros, counts)
        levels.append(
            IndexLevel(
                ones,
                ones | zeros,
                children.last_leaf[starts + counts - 1],
                starts,
                counts,
            )
        )
        buckets = buckets[starts]
    return levels


def search_index(
    levels: list[IndexLevel], buckets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Query each leaf against its bucket's tree, yielding batches of (leaf, later leaf) within ``max_distance``."""
    fingerprints = levels[0].pattern
    frontiers = [
        (
            len(levels) - 1,
            np.arange(len(buckets)),
            buckets,
            np.zeros(len(buckets), np.uint8),
        )
    ]
    while frontiers:
        height, leaf, node, distance = frontiers.pop()
        if len(leaf) > FRONTIER_ROWS:
            halves = zip(
                *(np.array_split(column, 2) for column in (leaf, node, distance))
            )
            frontiers.extend((height, *half) for half in halves)
            continue
        level = levels[height]
        distance = distance + np.bitwise_count(
            (fingerprints[leaf] ^ level.pattern[node]) & level.mask[node]
        )
        is_candidate = (distance <= max_distance) & (level.last_leaf[node] > leaf)
        leaf, node, distance = (
            leaf[is_candidate],
            node[is_candidate],
            distance[is_candidate],
        )
        if height == 0:
            yield leaf, node
        elif len(leaf):
            counts = level.child_count[node]
            children = expand_ranges(level.first_child[node], counts)
            frontiers.append(
                (
                    height - 1,
                    np.repeat(leaf, counts),
                    children,
                    np.repeat(distance, counts),
                )
            )


def link_within_buckets(rows: pa.Table, max_distance: int) -> pa.Table:
    """Link each fingerprint to the smallest one in its local component, so edges never outnumber rows."""
    mask, shared_bits, fingerprints = (
        rows[name].to_numpy() for name in ("mask", "shared_bits", "fingerprint")
    )
    order = np.lexsort((gray_rank(fingerprints.view(np.uint64)), shared_bits, mask))
    mask = mask[order]
    shared_bits = shared_bits[order]
    fingerprints = fingerprints[order]
    buckets = np.cumsum(
        np.append(
            False, (mask[1:] != mask[:-1]) | (shared_bits[1:] != shared_bits[:-1])
        )
    )

    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(distinct))
    for leaf, neighbour in search_index(
        build_index(fingerprints.view(np.uint64), buckets), buckets, max_distance
    ):
        left, right = node_ids[leaf], node_ids[neighbour]
        while (needs_merge := root[left] != root[right]).any():
            left = root[left[needs_merge]]
            right = root[right[needs_merge]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root[root], root):
                root = root[root]
    has_parent = distinct[root] != distinct
    return pa.table({"node": distinct[has_parent], "other": distinct[root][has_parent]})


def assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int, prefix_bits: int
) -> DataFrame:
    """Assign distinct fingerprints to buckets (mask, shared_bits) such that every near-duplicate pair shares one.

    The bits are split into ``max_distance + 1`` blocks, so a near-duplicate pair matches on at least one. The first
    ``prefix_bits`` of each block form a bucket key. Buckets with more than ``bucket_rows`` rows are split
    repeatedly on whole blocks of their remaining bits, which preserves every pair.
    """

    def extend_mask(mask: int) -> list[int]:
        bits = np.int64(1) << np.arange(64)
        blocks = np.array_split(bits[bits & mask == 0], max_distance + 1)
        return [
            mask | np.bitwise_or.reduce(block if mask else block[:prefix_bits])
            for block in blocks
        ]

    @arrow_udf("array<long>")
    def extend_masks(masks: pa.Array) -> pa.Array:
        distinct, mask_indices = np.unique(masks.to_numpy(), return_inverse=True)
        return pa.array(
            [extend_mask(mask) for mask in distinct], pa.list_(pa.int64())
        ).take(mask_indices)

    bucket_keys = ["mask", "shared_bits"]
    needs_split = (col("count") > bucket_rows) & (64 - bit_count("mask") > max_distance)
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    completed = []
    while True:
        bucketed = (
            pending.select("fingerprint", explode(extend_masks("mask")).alias("mask"))
            .withColumn("shared_bits", col("fingerprint").bitwiseAND(col("mask")))
            .checkpoint()
        )
        oversized_buckets = (
            bucketed.groupBy(*bucket_keys).count().filter(needs_split).checkpoint()
        )
        num_oversized = oversized_buckets.count()
        if not num_oversized:
            return reduce(DataFrame.unionByName, completed, bucketed)
        if num_oversized <= BROADCAST_ROW_LIMIT:
            oversized_buckets = broadcast(oversized_buckets)
        completed.append(bucketed.join(oversized_buckets, bucket_keys, "left_anti"))
        pending = bucketed.join(oversized_buckets, bucket_keys, "left_semi")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``document_key``, ``fingerprint`` and ``component`` for each row of ``docs``.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and ``component`` is the smallest
    fingerprint in the connected component. A text shorter than a shingle is treated as one shingle. Null and
    blank texts have fingerprint zero, which is linked like any other. Ids may be null or duplicated, and other
    columns are ignored. ``bucket_rows`` only affects partitioning, and its default is based on the rows per shuffle
    partition. Empty input returns no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    salted_docs = docs.select(
        "doc_id",
        document_key().alias("document_key"),
        simhash(shingle_words).alias("fingerprint"),
        (spark_partition_id() % NUM_JOIN_SALTS).alias("salt"),
    ).checkpoint()
    fingerprints = (
        salted_docs.groupBy("fingerprint")
        .agg(collect_set("salt").alias("salts"))
        .checkpoint()
        .coalesce(spark.sparkContext.defaultParallelism)
    )
    num_fingerprints = fingerprints.count()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_rows = bucket_rows or min(
        max(num_fingerprints // num_partitions, 3 * USUAL_BUCKET_ROWS), INDEX_ROWS
    )

    prefix_bits = max((num_fingerprints // USUAL_BUCKET_ROWS).bit_length(), 1)
    buckets = assign_buckets(fingerprints, max_distance, bucket_rows, prefix_bits)
    num_indexes = max(8 * num_partitions, buckets.count() // INDEX_ROWS)
    edges = (
        buckets.withColumn(
            "index", pmod(xxhash64("mask", "shared_bits"), lit(num_indexes))
        )
        .groupBy("index")
        .applyInArrow(
            lambda table: link_within_buckets(table, max_distance),
            "node long, other long",
        )
    )
    # Replicate each edge across its fingerprint's salts, so heavily duplicated texts do not skew the join.
    salted_components = (
        find_connected_components(edges)
        .withColumnRenamed("node", "fingerprint")
        .join(fingerprints, "fingerprint")
        .select("fingerprint", "other", explode("salts").alias("salt"))
    )
    return salted_docs.join(salted_components, ["fingerprint", "salt"], "left").select(
        "doc_id",
        "document_key",
        "fingerprint",
        coalesce("other", "fingerprint").alias("component"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ``doc_id``, nulls last."""
    sort_key = struct(col("doc_id").isNull(), "doc_id", "document_key")
    representatives = (
        group_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(F.min(sort_key)["document_key"].alias("document_key"))
    )
    return join_documents(representatives.select("document_key"), docs)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint in hex, and the smallest ``doc_id`` in its group as ``component_id``."""
    grouped = group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    grouped = grouped.drop("document_key").checkpoint()
    return with_group_aggregates(
        grouped, ["component"], "doc_id", F.min("doc_id").alias("first_id")
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        coalesce("first_id", "doc_id").alias("component_id"),
    )
