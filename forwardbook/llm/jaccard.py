"""An exact Jaccard similarity join on word shingles, implemented as a T-occurrence search over an inverted index.

A set can match a query only if it occurs in at least T of the query's posting lists. DivideSkip (Li, Lu and Lu,
2008) separates the long lists from the short ones, merges the short lists with a heap while skipping sets that
cannot reach the threshold, and looks up each remaining candidate in the long lists by binary search.

Spark co-locates the candidate sets without missing any similar pair:

1. Identical sets are deduplicated, and sets with too many unshared shingles to reach the threshold are pruned.
   Prefiltering on a fixed hash range eliminates most sets, so only the rest shuffle all their shingles.
2. Prefix filtering: with lists ordered by length, two similar sets both reach their first shared list with at least
   T shingles remaining. A set is assigned only to the buckets of that prefix, so boilerplate generates no candidates.
3. Large buckets are split into blocks, each searched together with the bucket's anchor (its most representative set).
   Only sets left unconnected to the anchor are then searched across all blocks, so the cost of a cluster of
   near-duplicates is linear in its size.

Shingles and sets are identified by 64-bit hashes.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forwardbook.functions.components import find_connected_components
from forwardbook.functions.groups import with_group_aggregates
from forwardbook.llm.repeats import materialize
from forwardbook.llm.texts import (
    NUM_JOIN_SALTS,
    document_key,
    hash_words,
    slice_by_size,
    split_words,
)
from forwardbook.sources.store import BROADCAST_ROW_LIMIT, new_output_dir

SLICE_BYTES = 1 << 21
# The prefilter's sampling fraction, as a multiple of the maximum fraction of unshared shingles a set may have.
SCREEN_MARGIN = 5 / 3
# Shingles are shuffled in this many passes to limit peak disk usage.
SHINGLE_PASSES = 4
# Target number of shingles per block of a bucket.
BLOCK_SHINGLES = 250_000
# DivideSkip's coefficient, which weighs the cost of merging against that of probing.
MERGE_COST = 0.0085
LINK = pa.schema(dict.fromkeys(["node", "other", "overlap", "union"], pa.int64()))

# A posting list and its weight: the number of query shingles that have this exact list.
WeightedList = tuple[list[int], int]
# Returns the smallest candidate greater than or equal to the given member.
NextCandidate = Callable[[int], int]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 32)) * np.uint64(0x9E3779B97F4A7C15)


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    words, word_indices, row_indices = split_words(pc.ascii_lower(texts))
    bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    word_hashes = np.pad(hash_words(words)[word_indices], (0, shingle_words))
    remaining_words = bounds[row_indices + 1] - np.arange(len(row_indices))
    hashes = np.zeros(len(row_indices), np.uint64)
    for offset in range(shingle_words):
        hashes = mix_hashes(
            hashes
            + word_hashes[offset : offset + len(hashes)] * (remaining_words > offset)
        )
    for start, end in pairwise(bounds.tolist()):
        shingles = np.sort(
            hashes[start : min(end, max(end - shingle_words, start) + 1)]
        )
        yield (
            shingles[np.append(True, shingles[1:] != shingles[:-1])]
            if len(shingles)
            else shingles
        )


def build_shingle_set(shingle_words: int, fraction: float = 1.0) -> Column:
    """Build a struct of a text's ``set_id``, ``size`` and ``shingles`` in the lowest ``fraction`` of the hash space."""
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    @arrow_udf("set_id long, size long, shingles array<long>")
    def shingle_texts(texts: pa.Array) -> pa.Array:
        ids, sizes, shingles = [], [], []
        for chunk in slice_by_size(pc.binary_length(texts), SLICE_BYTES):
            for hashes in iter_shingle_sets(texts[chunk], shingle_words):
                ids.append(xxhash.xxh3_64_intdigest(hashes.tobytes()) - 2**63)
                sizes.append(len(hashes))
                shingles.append(hashes[hashes <= max_hash].view(np.int64))
        columns = [
            pa.array(ids, pa.int64()),
            pa.array(sizes, pa.int64()),
            pa.array(shingles, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["set_id", "size", "shingles"])

    return shingle_texts(make_valid_utf8("text"))


def run_in_passes(
    sets: DataFrame, transform: Callable[[DataFrame, str], DataFrame], output_dir: str
) -> DataFrame:
    """Partition the sets' postings by shingle, apply ``transform`` to each part, and union the materialized results.

    ``transform`` also receives its own working path. Each pass frees its shuffle files before the next begins.
    """
    postings = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    results = []
    for part in range(SHINGLE_PASSES):
        part_postings = postings.where(pmod("shingle", lit(SHINGLE_PASSES)) == part)
        results.append(
            materialize(
                transform(part_postings, f"{output_dir}/work-{part}"),
                f"{output_dir}/part-{part}",
            )
        )
    return reduce(DataFrame.union, results)


def count_unshared_shingles(postings: DataFrame) -> DataFrame:
    """Count the shingles in each set that occur in no other set."""
    return (
        postings.groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last_set"))
        .where(col("set_id") == col("last_set"))
        .groupBy("set_id")
        .agg(count("*").alias("unshared"))
    )


def count_shared(postings: DataFrame, path: str) -> DataFrame:
    """Count each set's shared shingles, grouped by posting list ``length`` and ``bucket``."""
    # Bucket lists by their minimum set id, so sets sharing a passage are compared once rather than once per shingle.
    list_stats = postings.groupBy("shingle").agg(
        count("*").alias("length"), F.min("set_id").alias("bucket")
    )
    # Use a sort-merge join: this table grows with the corpus and takes many times its stored size when broadcast.
    list_stats = materialize(list_stats.where(col("length") > 1), path).hint("merge")
    return (
        postings.join(list_stats, "shingle")
        .groupBy("set_id", "size", "length", "bucket")
        .count()
    )


def merge_skip(
    lists: list[WeightedList], threshold: int, next_candidate: NextCandidate
) -> Iterator[tuple[int, int]]:
    """Yield (member, weight) for candidates whose total list weight reaches ``threshold``, in ascending order."""
    heap = [(members[0], list_idx) for list_idx, (members, _) in enumerate(lists)]
    heapify(heap)
    while heap:
        min_member = heap[0][0]
        pivot = None
        popped = []
        weight = 0
        # No member before the pivot can reach the threshold, so all popped lists can skip to it.
        while heap and (weight < threshold or heap[0][0] == pivot):
            pivot, list_idx = heappop(heap)
            popped.append(list_idx)
            weight += lists[list_idx][1]
        if weight < threshold:
            return
        if min_member == next_candidate(pivot):
            yield pivot, weight
            pivot += 1
        target = next_candidate(pivot)
        for list_idx in popped:
            members = lists[list_idx][0]
            if members[-1] >= target:
                heappush(heap, (members[bisect_left(members, target)], list_idx))


def divide_skip(
    lists: list[WeightedList], min_overlaps: np.ndarray, seek: NextCandidate
) -> Iterator[tuple[int, int]]:
    """Yield (member, overlap) for candidates that reach their ``min_overlaps``. ``lists`` must be shortest first."""
    threshold = int(min_overlaps.min())
    max_long_weight = min(
        threshold - 1, threshold / (MERGE_COST * math.log2(len(lists[-1][0])) + 1)
    )
    n_short, long_weight = len(lists), 0
    while n_short and long_weight + lists[n_short - 1][1] <= max_long_weight:
        n_short -= 1
        long_weight += lists[n_short][1]
    long_lists = lists[n_short:]
    for member, weight in merge_skip(lists[:n_short], threshold - long_weight, seek):
        max_overlap = weight + long_weight
        min_overlap = int(min_overlaps[member])
        for members, list_weight in long_lists:
            if max_overlap < min_overlap:
                break
            if members[-1] < member or members[bisect_left(members, member)] != member:
                max_overlap -= list_weight
        if max_overlap >= min_overlap:
            yield member, max_overlap


def build_inverted_index(
    shingles: np.ndarray, sizes: np.ndarray
) -> tuple[list[list[int]], np.ndarray]:
    """Return the distinct posting lists, shortest first, and the list index for each element of ``shingles``."""
    order = np.argsort(shingles, kind="stable")
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts = np.flatnonzero(np.append(True, np.diff(shingles[order]) != 0))
    lengths = np.diff(starts, append=len(order))
    # Shingles from a shared passage have identical lists. Deduplicate them so each is merged or probed only once.
    list_hashes = np.add.reduceat(
        mix_hashes(mix_hashes(mix_hashes(set_indices.astype(np.uint64) + 1))), starts
    )
    _, first_indices, inverse = np.unique(
        list_hashes, return_index=True, return_inverse=True
    )
    by_length = np.argsort(lengths[first_indices], kind="stable")
    list_indices = np.empty(len(order), np.int64)
    list_indices[order] = np.repeat(np.argsort(by_length)[inverse], lengths)
    return [
        set_indices[starts[i] : starts[i] + lengths[i]].tolist()
        for i in first_indices[by_length]
    ], list_indices


def search_block(block: pa.Table, percent: int, every_link: bool) -> pa.Table:
    """Match each query against the preceding sets. Unless ``every_link`` is set, skip those already connected to it."""
    block = block.append_column(
        "typical", pc.divide(block["room"].cast(pa.float64()), block["size"])
    )
    block = block.sort_by(
        [("is_query", "ascending"), ("typical", "descending"), ("set_id", "ascending")]
    )
    ids, sizes, max_overlaps, is_query = (
        block[name].to_numpy() for name in ("set_id", "size", "room", "is_query")
    )
    posting_lists, list_indices = build_inverted_index(
        pc.list_flatten(block["shingles"]).to_numpy(), sizes
    )
    ends = np.cumsum(sizes)
    component = np.arange(len(ids))
    links = []

    for query in np.flatnonzero(is_query).tolist():
        min_overlaps = -(-percent * (sizes[:query] + sizes[query]) // (100 + percent))
        is_candidate = (
            np.minimum(max_overlaps[:query], max_overlaps[query]) >= min_overlaps
        )
        if not is_candidate.any():
            continue
        candidates = [*np.flatnonzero(is_candidate).tolist(), len(ids)]
        list_ids, weights = np.unique_counts(
            list_indices[ends[query] - sizes[query] : ends[query]]
        )
        lists = [
            (posting_lists[list_id], weight)
            for list_id, weight in zip(list_ids.tolist(), weights.tolist())
        ]

        def next_candidate(member: int) -> int:
            return candidates[bisect_left(candidates, min(member, len(ids)))]

        for member, overlap in divide_skip(
            lists, np.where(is_candidate, min_overlaps, sizes[query]), next_candidate
        ):
            pair = sorted([ids[member], ids[query]], reverse=True)
            links.append(
                dict(
                    zip(
                        LINK.names,
                        [*pair, overlap, sizes[member] + sizes[query] - overlap],
                    )
                )
            )
            if not every_link:
                component[component == component[query]] = component[member]
                is_unconnected = is_candidate & (component[:query] != component[query])
                candidates[:] = [*np.flatnonzero(is_unconnected).tolist(), len(ids)]
    return pa.Table.from_pylist(links, LINK)


@dataclass(frozen=True)
class ShingleIndex:
    """The materialized tables used by the similarity search.

    ``documents`` has the doc_id, set_id, size and salt of every input row. ``sets`` has the shingles of the candidate
    sets. ``members`` assigns those sets to buckets and blocks. Its ``room`` column is an upper bound on a set's
    overlap with any set for which this is the first shared bucket.
    """

    documents: DataFrame
    sets: DataFrame
    members: DataFrame
    percent: int

    @classmethod
    def build(cls, docs: DataFrame, shingle_words: int, percent: int) -> "ShingleIndex":
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent"
            )
        path = new_output_dir(docs.sparkSession, "jaccard")
        size = col("size")
        texts = docs.select("doc_id", "text", document_key().alias("document_key"))
        sampled_set = build_shingle_set(
            shingle_words, SCREEN_MARGIN * (100 - percent) / 100
        ).alias("set")
        salt = (spark_partition_id() % NUM_JOIN_SALTS).alias("salt")
        documents = texts.select("doc_id", "document_key", sampled_set).select(
            "doc_id", "document_key", "set.*", salt
        )
        documents = materialize(documents, f"{path}/documents")

        unshared_counts = (
            run_in_passes(
                documents,
                lambda postings, _: count_unshared_shingles(postings),
                f"{path}/unshared",
            )
            .groupBy("set_id")
            .agg(F.sum("unshared").alias("unshared"))
        )
        candidates = (
            documents.where(size > 0)
            .groupBy("set_id")
            .agg(
                F.max("size").alias("size"), F.min("document_key").alias("document_key")
            )
            .join(unshared_counts, "set_id", "left")
            .where(100 * (size - zeroifnull("unshared")) >= percent * size)
        )
        keys = materialize(candidates.select("document_key"), f"{path}/keys")
        keys = broadcast(keys) if keys.count() <= BROADCAST_ROW_LIMIT else keys
        full_sets = texts.join(keys, "document_key", "left_semi").select(
            build_shingle_set(shingle_words).alias("set")
        )
        sets = materialize(
            full_sets.select("set.*").dropDuplicates(["set_id"]), f"{path}/sets"
        )

        longest_first = Window.partitionBy("set_id").orderBy(
            desc("length"), desc("bucket")
        )
        prefix_buckets = (
            run_in_passes(sets, count_shared, f"{path}/shared")
            .withColumn("room", F.sum("count").over(longest_first))
            .where(100 * col("room") >= percent * size)
            .groupBy("set_id", "size", "bucket")
            .agg(F.max("room").alias("room"))
        )
        bucket_aggs = [
            F.min("size").alias("least_size"),
            least(ceil(F.sum("size") / BLOCK_SHINGLES), ceil(count("*") / 2)).alias(
                "blocks"
            ),
            F.max(struct(col("room") / size, "set_id"))["set_id"].alias("anchor"),
        ]
        members = (
            with_group_aggregates(
                materialize(prefix_buckets, f"{path}/reached"),
                ["bucket"],
                "set_id",
                *bucket_aggs,
            )
            .where(
                (100 + percent) * col("room") >= percent * (size + col("least_size"))
            )
            .select("set_id", "bucket", "room", "blocks", "anchor")
            .withColumn("block", pmod(xxhash64("set_id"), "blocks"))
        )
        return cls(
            documents.drop("shingles", "document_key"),
            sets,
            materialize(members, f"{path}/members"),
            percent,
        )

    def search(self, assignments: DataFrame, every_link: bool) -> DataFrame:
        """Find links among the ``assignments`` (set_id, room, is_query) in each (bucket, block, turn) group."""
        percent = self.percent
        return (
            assignments.groupBy("set_id", "bucket", "block", "turn", "room")
            .agg(F.max("is_query").alias("is_query"))
            .join(self.sets, "set_id")
            .groupBy("bucket", "block", "turn")
            .applyInArrow(
                lambda block: search_block(block, percent, every_link),
                from_arrow_schema(LINK),
            )
        )

    def search_within_blocks(self) -> DataFrame:
        """Find enough links to connect similar sets in each block. A bucket's anchor is copied to all its blocks."""
        all_blocks = sequence(lit(0), col("blocks") - 1)
        blocks = when(col("set_id") == col("anchor"), all_blocks).otherwise(
            array("block")
        )
        assignments = self.members.withColumn("block", explode(blocks))
        return self.search(
            assignments.withColumns({"turn": lit(0), "is_query": lit(True)}),
            every_link=False,
        )

    def search_across_blocks(self, queries: DataFrame, every_link: bool) -> DataFrame:
        """Match a subset of ``members`` against all blocks of their buckets, in batches of at most a block's size."""
        batch_counts = queries.groupBy("bucket").agg(count("*").alias("queries"))
        sizes = self.members.groupBy("bucket").agg(
            count("*").alias("members"), F.max("blocks").alias("blocks")
        )
        n_batches = ceil(col("blocks") * col("queries") / col("members")).alias("turns")
        batch_counts = (
            batch_counts.join(sizes, "bucket").select("bucket", n_batches).checkpoint()
        )
        query_rows = (
            queries.join(batch_counts, "bucket")
            .withColumns(
                {"turn": pmod(xxhash64("set_id"), "turns"), "is_query": lit(True)}
            )
            .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        )
        index_rows = (
            self.members.join(batch_counts, "bucket")
            .withColumn("turn", explode(sequence(lit(0), col("turns") - 1)))
            .withColumn("is_query", lit(False))
        )
        return self.search(query_rows.unionByName(index_rows), every_link)

    def components(self) -> DataFrame:
        """Map each non-root set (``node``) to its root (``other``), the minimum set id in its connected component."""
        roots = find_connected_components(
            self.search_within_blocks().select("node", "other")
        )
        multi_block = self.members.where(col("blocks") > 1)
        anchors = multi_block.where(col("set_id") == col("anchor")).join(
            roots, col("node") == col("anchor")
        )
        unconnected = (
            multi_block.join(roots, col("node") == col("set_id"), "left")
            .join(
                anchors.select("bucket", col("other").alias("main")).checkpoint(),
                "bucket",
                "left",
            )
            .where(coalesce("other", "set_id") != coalesce("main", "anchor"))
            .select(*self.members.columns)
            .checkpoint()
        )
        if unconnected.isEmpty():
            return roots
        return find_connected_components(
            roots.union(
                self.search_across_blocks(unconnected, every_link=False).select(
                    "node", "other"
                )
            )
        )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs of distinct sets with Jaccard similarity of at least ``percent``, and each document's set.

    The pairs have ``set_id``, the smaller ``other_set_id``, ``overlap`` and ``union``. The membership table has
    ``doc_id``, ``set_id`` and ``n_shingles``, so duplicates share a set and are not paired with each other. Texts and
    edge cases are handled as in ``group_similar_documents``, which is cheaper when a large cluster of near-duplicates
    would produce very many pairs.
    """
    index = ShingleIndex.build(docs, shingle_words, percent)
    pairs = index.search_across_blocks(index.members, every_link=True).distinct()
    membership = index.documents.select(
        "doc_id", "set_id", col("size").alias("n_shingles")
    )
    return pairs.toDF("set_id", "other_set_id", "overlap", "union"), membership


def group_similar_documents(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``percent``. ASCII letters are
    lowercased, words are split on ASCII whitespace, and a text shorter than a shingle counts as one shingle. Null and
    blank texts are never linked. Texts are never truncated. Ids may be null or duplicated: each row is a document,
    and a component with only null ids gets a null id. Other columns are ignored. Empty input returns no rows.
    """
    index = ShingleIndex.build(docs, shingle_words, percent)
    sets = (
        index.documents.where(col("size") > 0)
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("own_first"), collect_set("salt").alias("salts"))
        .join(index.components(), col("node") == col("set_id"), "left")
        .select(
            "set_id",
            "own_first",
            "salts",
            coalesce("other", "set_id").alias("component"),
        )
        .checkpoint()
    )
    # Replicate each set's result across its salts, so that heavily duplicated texts do not skew the join.
    component_ids = with_group_aggregates(
        sets, ["component"], "set_id", F.min("own_first").alias("first_id")
    ).select(
        "set_id",
        coalesce("first_id", "own_first").alias("first_id"),
        explode("salts").alias("salt"),
    )
    return index.documents.join(component_ids, ["set_id", "salt"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first_id", "doc_id").alias("component_id"),
    )


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked, directly or transitively, by at least 85% Jaccard similarity on four-word shingles."""
    return group_similar_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4, percent=85
    )


SIMILAR_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM places
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 0)
), sets AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), postings AS (
    SELECT doc_id, size, shingle FROM shingles JOIN sets USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id
FROM reachable LEFT JOIN sets USING (doc_id)
GROUP BY doc_id
"""
