"""Exact substring deduplication: word passages via suffix trees, and byte strings via prefix doubling.

Most suffixes of a corpus share no long prefix with any other, and indexing them all would shuffle the corpus
many times over. Both jobs therefore first filter out exact duplicate documents and ranges in which every
suffix is provably unique. This prefilter has no false negatives. The remaining regions are indexed in full.

Both jobs treat null text as empty. Rows that share a ``doc_id`` are deduplicated to one result row, keeping
the text with the smallest hash. Rows with a null ``doc_id`` cannot be ordered and are returned with nothing
removed. Other columns are ignored.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    min_by,
    row_number,
    sha2,
    shiftright,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forwardbook.functions.groups import with_group_aggregates
from forwardbook.llm.texts import expand_ranges, hash_words, slice_by_size, split_words
from forwardbook.sources.store import (
    BROADCAST_ROW_LIMIT,
    resolve_hadoop_path,
    new_output_dir,
)

# Approximate amount of text that a task processes at a time.
SLICE_BYTES = 1 << 20
# Maximum number of suffixes per region. Longer ranges are split into overlapping regions.
REGION_SUFFIXES = 1 << 18
# A subtree with fewer suffixes than this is never worth splitting.
SMALL_SUBTREE = 1024
# A span is packed into one long as start * SPAN_BASE + stop.
SPAN_BASE = 1 << 32
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

REGIONS = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "suffixes": pa.int64(),
        "text": pa.binary(),
    }
)
REMOVALS = pa.schema(
    {
        "doc_id": pa.int64(),
        "length": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "kept": pa.binary(),
    }
)


def materialize(rows: DataFrame, path: str, compression: str = "zstd") -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read them back, deleting the shuffle files immediately.

    Spark would otherwise keep those files until garbage collection, so disk usage would accumulate across steps.
    """
    spark = rows.sparkSession
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        rows.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_cleanup)
    return spark.read.schema(rows.schema).parquet(path)


def encode_symbols(texts: pa.Array, by_words: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes or word hashes of all ``texts`` as one flat array, with the boundary offsets of each text."""
    if by_words:
        words, word_idx, row_idx = split_words(texts)
        return hash_words(words)[word_idx], np.searchsorted(
            row_idx, np.arange(len(texts) + 1)
        )
    lengths = pc.binary_length(texts).to_numpy()
    return np.frombuffer(b"".join(texts.to_pylist()), np.uint8), np.append(
        0, np.cumsum(lengths)
    )


def compute_prefix_hashes(symbols: np.ndarray, length: int) -> list[np.ndarray]:
    """Hash the prefix at each position, returning one array per prefix length as it doubles up to ``length``."""
    if symbols.itemsize == 1 and min(length, len(symbols)) >= 8:
        levels = [np.ndarray(len(symbols) - 7, "<u8", symbols, strides=1).copy()]
        prefix_len = 8
    else:
        levels = [symbols.astype(np.uint64, copy=False)]
        prefix_len = 1
    while prefix_len < length:
        step = min(prefix_len, length - prefix_len)
        hashes = levels[-1][:-step] >> 29
        hashes ^= levels[-1][:-step]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += levels[-1][step:]
        levels.append(hashes)
        prefix_len += step
    return levels


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_window_runs(
    breaks: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return runs of start positions whose windows fit in one text, as (text index, start, stop), split at breaks."""
    is_run_start = np.append(True, breaks)
    is_run_start[bounds[bounds < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(bounds[:-1], starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(is_run_start)), bounds[text_idx + 1] - window + 1
    )
    is_nonempty = stops > starts
    return text_idx[is_nonempty], starts[is_nonempty], stops[is_nonempty]


def with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Return one row per document with its list of packed ``spans``. The document's length bounds the list size."""
    spans_by_doc = (
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("span").alias("spans"))
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy(xxhash64("text")))
    return (
        texts.join(spans_by_doc, "doc_id", how)
        .withColumn("choice", row_num)
        .where((col("choice") == 1) | col("doc_id").isNull())
        .drop("choice")
    )


def merge_spans(
    packed_spans: pa.ListScalar, length: int, window: int
) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans, clip them to ``length``, and drop those shorter than ``window``."""
    if not packed_spans.is_valid:
        return []
    starts, stops = np.divmod(np.sort(packed_spans.values.to_numpy()), SPAN_BASE)
    max_stops = np.minimum(np.maximum.accumulate(stops), length)
    has_gap = starts[1:] > max_stops[:-1]
    merged = zip(
        starts[np.append(True, has_gap)].tolist(),
        max_stops[np.append(has_gap, True)].tolist(),
    )
    return [(start, stop) for start, stop in merged if stop - start >= window]


def find_candidate_regions(
    texts: DataFrame, window: int, anchor: int, by_words: bool
) -> DataFrame:
    """Return the regions of ``texts`` in which a suffix may share its first ``window`` symbols with another.

    A window's anchor is its minimizer: the substring of ``anchor`` symbols with the smallest hash. Equal windows
    have equal anchors, so a window whose anchor occurs only once is unique. Consecutive windows often share an
    anchor and are represented by a single row.
    """

    def build_anchor_batch(
        symbols: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray
    ) -> pa.RecordBatch:
        hashes = compute_prefix_hashes(symbols, anchor)[-1]
        minimizers = sliding_minimum(hashes, window - anchor + 1)
        # A run also ends when its anchor leaves the window and an equal one replaces it, as in periodic text.
        breaks = (minimizers[1:] != minimizers[:-1]) | (
            hashes[: len(minimizers)] == minimizers
        )[:-1]
        text_idx, starts, stops = find_window_runs(
            breaks, bounds.clip(0, len(symbols)), window
        )
        spans = (
            (starts - bounds[text_idx]) * SPAN_BASE
            + stops
            - bounds[text_idx]
            + window
            - 1
        )
        # Send a locally duplicated anchor to its partition only once. Spread the other occurrences to avoid skew.
        keys = pd.Series(minimizers[starts].view(np.int64))
        partition_keys = np.where(keys.duplicated(), doc_ids[text_idx] ^ spans, keys)
        columns = [
            partition_keys,
            keys.duplicated(keep=False).to_numpy(),
            doc_ids[text_idx],
            spans,
        ]
        return pa.record_batch(columns, ["anchor", "recurs", "doc_id", "span"])

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(pc.binary_length(batch["text"]), SLICE_BYTES):
                symbols, bounds = encode_symbols(batch["text"][rows], by_words)
                # Overlapping chunks keep the hash arrays small, even for very long texts.
                for offset in range(0, len(symbols), REGION_SUFFIXES):
                    chunk = symbols[offset : offset + REGION_SUFFIXES + window - 1]
                    yield build_anchor_batch(
                        chunk, bounds - offset, batch["doc_id"][rows].to_numpy()
                    )

    def filter_repeated_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Keep the first and last rows, which may have a duplicate in another batch. False positives are harmless.
            is_equal = np.concatenate(
                [[True], np.diff(batch["anchor"].to_numpy()) == 0, [True]]
            )
            yield batch.select(["doc_id", "span"]).filter(
                pc.or_(batch["recurs"], is_equal[1:] | is_equal[:-1])
            )

    def extract_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regions = []
            for doc_id, text, spans in zip(
                batch["doc_id"].to_pylist(), batch["text"], batch["spans"]
            ):
                symbols = text.as_py().split() if by_words else text.as_py()
                for span_start, span_stop in merge_spans(spans, len(symbols), window):
                    for start in range(
                        span_start, span_stop - window + 1, REGION_SUFFIXES
                    ):
                        part = symbols[
                            start : min(span_stop, start + REGION_SUFFIXES + window - 1)
                        ]
                        regions.append(
                            (
                                doc_id,
                                start,
                                len(part) - window + 1,
                                b" ".join(part) if by_words else part,
                            )
                        )
            yield pa.RecordBatch.from_struct_array(
                pa.array(regions, pa.struct(REGIONS))
            )

    spans = (
        texts.mapInArrow(
            extract_anchors, "anchor long, recurs boolean, doc_id long, span long"
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(filter_repeated_anchors, "doc_id long, span long")
    )
    return with_spans(texts, spans, "inner").mapInArrow(
        extract_regions, from_arrow_schema(REGIONS)
    )


def remove_repeats(
    docs: DataFrame,
    window: int,
    anchor: int,
    by_words: bool,
    find_repeats: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Prefilter ``docs`` to candidate regions, find repeated spans with ``find_repeats``, and remove those spans.

    ``find_repeats`` also receives a new staging directory, which is deleted once the spans are materialized.
    """
    spark = docs.sparkSession
    staging_dir = new_output_dir(spark, "repeat-steps")
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    texts_with_id = texts.where(col("doc_id").isNotNull())

    # Index only the first copy of each text. Every window of a later duplicate is a repeat.
    digests = texts_with_id.select(
        "doc_id", xxhash64("text").alias("choice"), sha2("text", 256).alias("digest")
    )
    digests = digests.groupBy("doc_id").agg(min_by("digest", "choice").alias("digest"))
    digests = materialize(digests, f"{staging_dir}/digests")
    duplicates = (
        with_group_aggregates(
            digests, ["digest"], "doc_id", F.min("doc_id").alias("first_id")
        )
        .where(col("doc_id") > col("first_id"))
        .select("doc_id")
        .checkpoint()
    )
    can_broadcast = duplicates.count() <= BROADCAST_ROW_LIMIT
    unique_texts = texts_with_id.join(
        broadcast(duplicates) if can_broadcast else duplicates, "doc_id", "left_anti"
    )

    regions = materialize(
        find_candidate_regions(unique_texts, window, anchor, by_words),
        f"{staging_dir}/regions",
    )
    repeats = materialize(
        find_repeats(regions, staging_dir), new_output_dir(spark, "repeats")
    )
    fs, staging_path = resolve_hadoop_path(spark, staging_dir)
    fs.delete(staging_path, True)
    dup_spans = duplicates.withColumn("span", lit(SPAN_BASE - 1))

    def drop_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(pc.binary_length(batch["text"]), SLICE_BYTES):
                results = []
                for doc_id, text, spans in zip(
                    *batch[rows].select(["doc_id", "text", "spans"]).columns
                ):
                    symbols = text.as_py().split() if by_words else text.as_py()
                    removed = merge_spans(spans, len(symbols), window)
                    bounds = [
                        0,
                        *(bound for span in removed for bound in span),
                        len(symbols),
                    ]
                    parts = [
                        symbols[start:stop]
                        for start, stop in zip(bounds[::2], bounds[1::2])
                        if stop > start
                    ]
                    kept = (
                        b" ".join(map(b" ".join, parts))
                        if by_words
                        else b"".join(parts)
                    )
                    results.append(
                        (
                            doc_id.as_py(),
                            len(symbols),
                            len(symbols) - sum(map(len, parts)),
                            removed,
                            kept,
                        )
                    )
                yield pa.RecordBatch.from_struct_array(
                    pa.array(results, pa.struct(REMOVALS))
                )

    return with_spans(texts, repeats.unionByName(dup_spans), "left").mapInArrow(
        drop_spans, from_arrow_schema(REMOVALS)
    )


def mark_repeated_suffixes(paths: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes that share a full-depth tree node with a suffix of an earlier document.

    ``paths`` has one row of edge labels per suffix. The tree is built from the root, level by level. A suffix that
    is alone on its branch is a leaf and is dropped, so only shared nodes remain at the last level.
    """
    suffixes = np.arange(len(paths))
    node_ids = np.zeros(len(paths), np.int64)
    for labels in paths.T:
        node_ids = pd.factorize(node_ids << 32 | labels[suffixes])[0]
        is_internal = np.bincount(node_ids)[node_ids] > 1
        suffixes = suffixes[is_internal]
        node_ids = node_ids[is_internal]
    min_doc_ids = np.full(len(paths), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, node_ids, doc_ids[suffixes])
    is_repeat = np.zeros(len(paths), bool)
    is_repeat[suffixes] = doc_ids[suffixes] > min_doc_ids[node_ids]
    return is_repeat


def find_suffix_tree_repeats(
    regions: DataFrame, window: int, suffixes_per_group: int
) -> DataFrame:
    """Return the span of each word window in ``regions`` that also occurs in an earlier document.

    The suffix tree is distributed. Suffixes are partitioned by their first word, and a skewed prefix is doubled
    in length until its subtree fits in memory. Subtrees are packed into groups of about ``suffixes_per_group``
    suffixes, and each task builds its groups' subtrees to a depth of ``window``. Edges are labelled with hashes
    at depths that also double, so each suffix is shuffled as a few bytes rather than as its words.
    """
    num_suffixes = regions.agg(F.sum("suffixes")).first()[0] or 0
    num_partitions = int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_groups = max(math.ceil(num_suffixes / suffixes_per_group), 8 * num_partitions)

    def iter_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        for batch in batches:
            for rows in slice_by_size(pc.binary_length(batch["text"]), SLICE_BYTES):
                doc_ids, starts, counts = (
                    batch[name][rows].to_numpy()
                    for name in ("doc_id", "start", "suffixes")
                )
                word_hashes, bounds = encode_symbols(batch["text"][rows], by_words=True)
                positions = expand_ranges(bounds[:-1], counts)
                prefixes = [
                    level[positions].view(np.int64)
                    for level in compute_prefix_hashes(word_hashes, window)
                ]
                yield np.repeat(doc_ids, counts), expand_ranges(starts, counts).astype(
                    np.int32
                ), prefixes

    # A prefix is skewed if its suffixes would fill half a group. An evenly spaced sample estimates this well
    # enough, and correctness does not depend on it. At most about a million prefixes of each length can be skewed.
    skew_threshold = max(
        num_suffixes // (2 * num_groups), num_suffixes // 1_000_000, SMALL_SUBTREE
    )
    stride = max(skew_threshold // 32, SMALL_SUBTREE // 4)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, prefixes in iter_suffixes(batches):
            offset = prefixes[-1].sum() % stride
            yield pa.record_batch(
                [np.concatenate([level[offset::stride] for level in prefixes])],
                ["prefix"],
            )

    histogram = (
        regions.mapInArrow(sample_prefixes, "prefix long").groupBy("prefix").count()
    )
    skewed = (
        histogram.where(col("count") * stride >= skew_threshold)
        .select("prefix")
        .toArrow()["prefix"]
        .to_numpy()
    )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        skewed_index = pd.Index(skewed)
        for doc_ids, starts, prefixes in iter_suffixes(batches):
            subtree_keys = prefixes[0]
            for longer_prefixes in prefixes[1:]:
                subtree_keys = np.where(
                    skewed_index.get_indexer(subtree_keys) >= 0,
                    longer_prefixes,
                    subtree_keys,
                )
            paths = np.stack(
                [*(level >> 32 for level in prefixes), prefixes[-1]], axis=1
            ).astype(np.uint32)
            # A map-side tree of just these suffixes already identifies most copies of a very common passage.
            is_repeat = mark_repeated_suffixes(paths, doc_ids)
            group_ids = (
                np.where(is_repeat, doc_ids + starts, subtree_keys) % num_groups
            ).astype(np.int32)
            labels = pa.array(
                paths.view(f"S{4 * paths.shape[1]}").ravel(),
                pa.binary(4 * paths.shape[1]),
            )
            labels = pc.if_else(is_repeat, None, labels.cast(pa.binary()))
            yield pa.record_batch(
                [group_ids, doc_ids, starts, labels],
                ["group", "doc_id", "start", "path"],
            )

    def find_group_repeats(group: pa.Table) -> pa.Table:
        known_repeats = group.filter(group["path"].is_null())
        leaves = group.drop_null()
        if leaves.num_rows:
            labels = leaves["path"].combine_chunks()
            paths = np.frombuffer(
                labels.buffers()[2], np.uint32, labels.total_values_length // 4
            )
            leaves = leaves.filter(
                mark_repeated_suffixes(
                    paths.reshape(len(labels), -1), leaves["doc_id"].to_numpy()
                )
            )
        return pa.concat_tables([known_repeats, leaves]).select(["doc_id", "start"])

    return (
        regions.mapInArrow(
            partition_suffixes, "group int, doc_id long, start int, path binary"
        )
        .groupBy("group")
        .applyInArrow(find_group_repeats, "doc_id long, start int")
        .select(
            "doc_id", (col("start") * SPAN_BASE + col("start") + window).alias("span")
        )
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, suffixes_per_group: int = 500_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Overlapping windows are merged into maximal spans. Passages repeated only within one document are kept, and
    windows are matched against the original input, not the remaining text. The result has ``doc_id``, ``n_words``,
    ``n_removed``, ``removed_spans`` (in words, stop exclusive) and ``text``, the remaining words joined by single
    spaces. Empty input returns no rows.
    """

    def find_repeats(regions: DataFrame, staging_dir: str) -> DataFrame:
        return find_suffix_tree_repeats(regions, window, suffixes_per_group)

    result = remove_repeats(
        docs,
        window,
        anchor=math.ceil(0.6 * window),
        by_words=True,
        find_repeats=find_repeats,
    )
    return (
        result.withColumnRenamed("length", "n_words")
        .withColumn("text", col("kept").cast("string"))
        .drop("kept")
    )


# Prefix doubling gives each region byte a position in corpus order: its block id, then an offset of this many bits.
BLOCK_BITS = 21
# The prefix length used for the initial ranks, and the shorter minimizer length used to group the suffixes.
FIRST_RANK_BYTES, FIRST_GROUP_BYTES = 32, 10
# A group with more suffixes than this is skewed and gets split. Skewed groups are identified by 24 bits of their hash.
CROWDED_GROUP, GROUP_LABELS = 1 << 17, 1 << 24
# Rank pairs are sorted in groups that each cover this many values of the first rank.
RANKS_PER_GROUP = 1 << 11

# A suffix's rank is the position of the earliest suffix with the same prefix. Within a repeat, ranks increase with
# positions, so rows are run-length encoded: the suffix at position + i has rank + i, for each i below length.
RANKS = "position long, length long, rank long"


def merge_rank_runs(
    positions: np.ndarray, lengths: np.ndarray, ranks: np.ndarray
) -> pa.RecordBatch:
    """Merge adjacent runs that are contiguous in both position and rank."""
    deltas = ranks - positions
    is_contiguous = (positions[1:] == (positions + lengths)[:-1]) & (
        deltas[1:] == deltas[:-1]
    )
    run_starts = np.flatnonzero(np.append(True, ~is_contiguous)[: len(positions)])
    columns = [
        positions[run_starts],
        np.add.reduceat(lengths, run_starts),
        ranks[run_starts],
    ]
    return pa.record_batch(columns, ["position", "length", "rank"])


def build_rerank_batch(
    group: np.ndarray, positions: np.ndarray, lengths: np.ndarray, content: pa.Array
) -> pa.RecordBatch:
    """Build the input rows for ``rerank`` from one block's suffix runs and the ``content`` they are ranked by.

    Only the first of several equal runs is sent to its group. The others take its position as a provisional rank,
    which ``expand_block_ranks`` resolves later. Even the most frequent string thus adds only one row per block to
    its group.
    """
    content_ids = pc.dictionary_encode(content).indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(content_ids), prepend=-1) > 0
    columns = {
        "group": np.where(is_first, group, positions).astype(np.int32),
        "position": positions,
        "length": lengths,
        "rank": pa.array(positions[is_first][content_ids], mask=is_first),
        "content": pc.if_else(is_first, content, None),
    }
    return pa.record_batch(columns)


def rerank(
    runs: DataFrame,
    classify: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]],
    path: str,
) -> DataFrame:
    """Sort ``runs`` in Spark, rank each suffix by its earliest equal suffix, and drop unique suffixes.

    ``classify`` splits rows into segments and returns each segment's row index, offset, length and equivalence
    class. Segments in a class are equal suffix by suffix. Each group is streamed in position order, and only rows
    holding the first segment of a class are carried over, so memory does not grow with the number of duplicates.
    """

    def rank_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            yield batch.select(["position", "length", "rank"]).drop_null()
            batch = batch.filter(batch["rank"].is_null())
            for chunk in slice_by_size(batch["length"], SLICE_BYTES // 2):
                rows = pa.concat_batches([*carryover, batch[chunk]])
                row_idx, offsets, lengths, class_ids = classify(rows)
                positions = rows["position"].to_numpy()[row_idx] + offsets
                class_sizes = np.bincount(class_ids)
                min_positions = np.full(len(class_sizes), np.iinfo(np.int64).max)
                np.minimum.at(min_positions, class_ids, positions)
                ranks = min_positions[class_ids]
                is_shared = class_sizes[class_ids] > 1
                yield merge_rank_runs(
                    positions[is_shared], lengths[is_shared], ranks[is_shared]
                )

                group_ids = rows["group"].to_numpy()
                is_representative = (
                    np.bincount(row_idx[ranks == positions], minlength=len(group_ids))
                    > 0
                )
                carryover = [
                    rows.filter(is_representative & (group_ids == group_ids[-1]))
                ]

    ranked = (
        runs.repartition("group")
        .sortWithinPartitions("group", "position")
        .mapInArrow(rank_sorted_runs, RANKS)
    )
    return materialize(ranked, path).withColumn(
        "block", shiftright("position", BLOCK_BITS)
    )


def expand_block_ranks(runs: pa.Table) -> tuple[int, np.ndarray]:
    """Return a block's base position and the rank of each of its suffixes, with -1 for unique suffixes."""
    positions, lengths, start_ranks = (
        runs[name].to_numpy() for name in ("position", "length", "rank")
    )
    base = int(positions[0]) >> BLOCK_BITS << BLOCK_BITS
    offsets = expand_ranges(positions - base, lengths)
    ranks = np.full(offsets.max() + 1, -1)
    # Resolve references within this block: their targets are not unique and may have been given an earlier rank.
    is_local_ref = (start_ranks >= base) & (start_ranks < positions)
    targets = expand_ranges(start_ranks[is_local_ref] - base, lengths[is_local_ref])
    ranks[targets] = base + targets
    ranks[offsets] = offsets + np.repeat(start_ranks - positions + base, lengths)
    ranks[expand_ranges(positions[is_local_ref] - base, lengths[is_local_ref])] = ranks[
        targets
    ]
    return base, ranks


def compute_initial_ranks(blocks: DataFrame, depth: int, path: str) -> DataFrame:
    """Rank the suffixes of ``blocks`` by their first ``depth`` bytes.

    Suffixes are grouped by their minimizer, the smallest hash of a short substring within those bytes. Adjacent
    suffixes usually share it, so they are shuffled together as one text segment.
    """
    minimizer_len = min(FIRST_GROUP_BYTES, depth)

    def compute_minimizers(text: np.ndarray) -> np.ndarray:
        return sliding_minimum(
            compute_prefix_hashes(text, minimizer_len)[-1], depth - minimizer_len + 1
        ).view(np.int64)

    stride = CROWDED_GROUP // 64

    def sample_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in (text for batch in batches for text in batch["text"]):
            minimizers = compute_minimizers(np.frombuffer(text.as_buffer(), np.uint8))
            yield pa.record_batch([minimizers[::stride] % GROUP_LABELS], ["label"])

    histogram = (
        blocks.select("text")
        .mapInArrow(sample_labels, "label long")
        .groupBy("label")
        .count()
    )
    skewed = (
        histogram.where(col("count") * stride > CROWDED_GROUP)
        .select("label")
        .toArrow()["label"]
        .to_numpy()
    )

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_skewed = np.zeros(GROUP_LABELS, bool)
        is_skewed[skewed] = True
        for batch in batches:
            for block_id, text, bounds in zip(
                batch["block"].to_pylist(), batch["text"], batch["bounds"]
            ):
                text = np.frombuffer(text.as_buffer(), np.uint8)
                groups = compute_minimizers(text)
                if len(skewed):
                    prefix_hashes = compute_prefix_hashes(text, depth)[-1].view(
                        np.int64
                    )
                    groups = np.where(
                        is_skewed[groups & (GROUP_LABELS - 1)], prefix_hashes, groups
                    )
                # The separator byte after each region neither starts a suffix nor belongs to one.
                _, starts, stops = find_window_runs(
                    groups[1:] != groups[:-1], bounds.values.to_numpy(), depth + 1
                )
                sizes = stops - starts + depth - 1
                buffers = [
                    np.append(0, np.cumsum(sizes)).astype(np.int32),
                    text[expand_ranges(starts, sizes)],
                ]
                segments = pa.Array.from_buffers(
                    pa.binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
                )
                yield build_rerank_batch(
                    groups[starts],
                    (block_id << BLOCK_BITS) + starts,
                    stops - starts,
                    segments,
                )

    def classify_by_prefix(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        lengths = rows["length"].to_numpy()
        row_idx = np.repeat(np.arange(len(lengths)), lengths)
        data = np.frombuffer(rows["content"].buffers()[2], np.uint8)
        keys = sliding_window_view(data, depth).view(f"V{depth}")[:, 0][
            np.arange(len(row_idx)) + (depth - 1) * row_idx
        ]
        keys = pa.Array.from_buffers(
            pa.binary(depth), len(row_idx), [None, pa.py_buffer(keys)]
        )
        class_ids = pc.dictionary_encode(keys).indices.to_numpy().astype(np.int64)
        return (
            row_idx,
            expand_ranges(np.zeros_like(lengths), lengths),
            np.ones_like(row_idx),
            class_ids,
        )

    segments = blocks.select("block", "text", "bounds").mapInArrow(
        split_blocks, f"group int, {RANKS}, content binary"
    )
    return rerank(segments, classify_by_prefix, path)


def rank_by_prefix_doubling(ranks: DataFrame, offset: int, path: str) -> DataFrame:
    """Rank each suffix by the pair of its own rank and the rank of the suffix ``offset`` bytes later.

    If either suffix is unique, so is the pair. A run of pairs is encoded as its first rank, its length and the
    constant gap between the two ranks. Two runs with the same gap contain equal pairs where they overlap.
    """

    def build_rank_pairs(runs: pa.Table) -> pa.Table:
        base, block_ranks = expand_block_ranks(runs)
        left = block_ranks[:-offset]
        right = block_ranks[offset:]
        paired = (left >= 0) & (right >= 0)
        is_seq = np.diff(block_ranks, prepend=-3) == 1
        extends = (
            paired
            & np.roll(paired, 1)
            & is_seq[:-offset]
            & is_seq[offset:]
            & (left & (RANKS_PER_GROUP - 1) != 0)
        )
        starts = np.flatnonzero(paired & ~extends)
        lengths = np.flatnonzero(paired & ~np.roll(extends, -1)) + 1 - starts
        pairs = np.stack([left[starts], right[starts] - left[starts], lengths], axis=1)
        groups = (
            pd.util.hash_array(pairs[:, 0] // RANKS_PER_GROUP).view(np.int64)
            + pairs[:, 1]
        )
        content = pa.Array.from_buffers(
            pa.binary(24), len(pairs), [None, pa.py_buffer(pairs.tobytes())]
        )
        return pa.table(
            build_rerank_batch(
                groups, base + starts, lengths, content.cast(pa.binary())
            )
        )

    def classify_by_overlap(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        left, gaps, lengths = (
            np.frombuffer(rows["content"].buffers()[2], np.int64, 3 * len(rows))
            .reshape(-1, 3)
            .T
        )
        # Map each (rank group, gap) bucket to its own range of one axis, then split the axis at every run boundary.
        bucket_ids = (
            pd.factorize(left // RANKS_PER_GROUP)[0] * len(rows) + pd.factorize(gaps)[0]
        )
        starts = bucket_ids * RANKS_PER_GROUP + left % RANKS_PER_GROUP
        boundaries, boundary_idx = np.unique(
            np.stack([starts, starts + lengths]), return_inverse=True
        )
        start_idx, stop_idx = boundary_idx.reshape(2, -1)
        row_idx = np.repeat(np.arange(len(rows)), stop_idx - start_idx)
        class_ids = expand_ranges(start_idx, stop_idx - start_idx)
        return (
            row_idx,
            boundaries[class_ids] - starts[row_idx],
            np.diff(boundaries)[class_ids],
            class_ids,
        )

    # Blocks are few and large, so range partitioning balances them better than hash partitioning.
    by_block = ranks.repartitionByRange("block").groupBy("block")
    pairs = by_block.applyInArrow(
        build_rank_pairs, f"group int, {RANKS}, content binary"
    )
    return rerank(pairs, classify_by_overlap, path)


def prefix_doubling_repeats(
    regions: DataFrame, staging_dir: str, min_bytes: int
) -> DataFrame:
    """Return the spans of ``regions`` covered by substrings of ``min_bytes`` bytes that also start earlier.

    Sorting pairs of ranks for one prefix length gives the ranks for twice that length. Suffixes are dropped as
    they become unique, and doubling stops when none remain or the prefix length reaches ``min_bytes``. Only the
    suffix array's classes of equal prefixes matter here, so a class is ranked by its earliest member rather than
    lexicographically. A suffix whose final rank differs from its position starts a repeat.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 20
        for batch in batches:
            sizes = pc.add(pc.binary_length(batch["text"]), 1)
            for rows in slice_by_size(sizes, SLICE_BYTES):
                columns = {
                    "block": [block_id],
                    "text": [b"\0".join([*batch["text"][rows].to_pylist(), b""])],
                    "bounds": [np.append(0, np.cumsum(sizes[rows].to_numpy()))],
                    "doc_ids": [batch["doc_id"][rows].to_numpy()],
                    "starts": [batch["start"][rows].to_numpy()],
                }
                yield pa.record_batch(columns)
                block_id += 1

    sorted_regions = regions.repartitionByRange("doc_id", "start").sortWithinPartitions(
        "doc_id", "start"
    )
    schema = "block long, text binary, bounds array<long>, doc_ids array<long>, starts array<long>"
    # Each byte is expensive to process. Write blocks uncompressed so that the split size caps the bytes per task.
    blocks = materialize(
        sorted_regions.mapInArrow(build_blocks, schema),
        f"{staging_dir}/blocks",
        compression="none",
    )

    depth = min(FIRST_RANK_BYTES, min_bytes)
    ranks = compute_initial_ranks(blocks, depth, f"{staging_dir}/ranks-{depth}")
    while depth < min_bytes and not ranks.isEmpty():
        offset = min(depth, min_bytes - depth)
        depth += offset
        ranks = rank_by_prefix_doubling(ranks, offset, f"{staging_dir}/ranks-{depth}")

    def extract_repeat_spans(runs: pa.Table, block: pa.Table) -> pa.Table:
        base, block_ranks = (
            expand_block_ranks(runs) if runs.num_rows else (0, np.zeros(0, np.int64))
        )
        is_repeat = (block_ranks >= 0) & (
            block_ranks != base + np.arange(len(block_ranks))
        )
        run_starts, run_stops = (
            np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        bounds, doc_ids, starts = (
            block[name][0].values.to_numpy() for name in ("bounds", "doc_ids", "starts")
        )
        region_idx = np.searchsorted(bounds, run_starts, "right") - 1
        doc_offsets = starts[region_idx] - bounds[region_idx]
        spans = (
            (run_starts + doc_offsets) * SPAN_BASE
            + run_stops
            + doc_offsets
            + min_bytes
            - 1
        )
        return pa.table({"doc_id": doc_ids[region_idx], "span": spans})

    by_block = ranks.groupBy("block").cogroup(blocks.drop("text").groupBy("block"))
    return by_block.applyInArrow(extract_repeat_spans, "doc_id long, span long")


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document, even if the two
    occurrences overlap. Substrings never cross documents and are matched against the original input, not the
    remaining text. The result has ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` (in bytes,
    stop exclusive) and ``kept``, which is binary because a span boundary can fall inside a multibyte character.
    Empty input returns no rows.
    """
    find_repeats = partial(prefix_doubling_repeats, min_bytes=min_bytes)
    anchor = math.ceil(0.4 * min_bytes)
    result = remove_repeats(
        docs, min_bytes, anchor, by_words=False, find_repeats=find_repeats
    )
    return result.withColumnRenamed("length", "n_bytes")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages from earlier documents, and hash the remaining text."""
    result = remove_repeated_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet"), window=50
    )
    return result.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 100-byte substrings that occurred earlier, and hash the remaining bytes."""
    result = remove_repeated_bytes(
        spark.read.parquet(f"{data_dir}/documents.parquet"), min_bytes=100
    )
    return result.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
