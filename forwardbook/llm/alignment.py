"""Token alignment between two tokenizers, as needed for cross-tokenizer model distillation.

A is a byte-level BPE tokenizer and B is a SentencePiece model. Both encode the same bytes, so each token has a byte
range. Shared token boundaries split a text into *groups*, and tokens with overlapping ranges are *linked*.

Where the tokenizers agree, their arrays of token end offsets are equal at a constant index shift, so the alignment
follows a diagonal. A galloping search skips these runs by comparing windows of doubling width. Where they disagree,
the group is scanned token by token, and the search resumes with the shift reached at the end of the group.

Texts are never shuffled. Only the counts of linked id pairs are, after partial aggregation within each task.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forwardbook.llm.texts import expand_ranges, slice_by_size
from forwardbook.sources.store import ensure_checkpoint_dir

# Chunk sizes in bytes for deduplicating words before tokenization, for encoding and for alignment, respectively.
VOCABULARY_BYTES = 1 << 25
ENCODED_BYTES = 1 << 12
SLICE_BYTES = 1 << 20
# The end offset arrays are split into lanes of this many tokens, which NumPy advances in lockstep.
LANE_TOKENS = 128
# Maximum number of id pairs whose counts are broadcast, at 17 bytes each.
IN_MEMORY_PAIRS = 4_000_000
# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Short Latin-script words, which split the same way in every Unicode version.
PLAIN_WORD = re.compile(r"[\t\n -~\u00c0-\u024f]{1,64}")
# Matches tokens that span one of the word boundaries used by ``pretokenize``.
CROSSES_WORD_BOUNDARY = re.compile(rb"(?s)(?:[!-~]|[\xc3-\xdf].|\A[\x80-\xbf]) ")
SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"],
        pa.int64(),
    )
    | {"groups_sha256": pa.string()}
)


def has_rank_ordered_ids(config: dict) -> bool:
    """Return whether this is a standard byte-level tokenizer whose token ids follow merge rank order."""
    model = config["model"]
    pre_tok = config["pre_tokenizer"] or {}
    merge_ids = [
        model["vocab"].get("".join(merge).replace(" ", ""))
        for merge in model.get("merges", [])
    ]
    is_standard = (
        pre_tok.get("type") == "ByteLevel"
        and pre_tok.get("use_regex", True)
        and not config["normalizer"]
    )
    return bool(
        is_standard
        and merge_ids == list(range(256, 256 + len(merge_ids)))
        and merge_ids
    )


def load_tokenizers(
    spark: SparkSession, byte_level_path: str, sentencepiece_path: str
) -> Broadcast:
    """Load and broadcast both tokenizers and their token bytes. Only the driver needs access to the files.

    The broadcast size depends on the vocabularies, not on the corpus.
    """
    bpe_json = Path(byte_level_path).read_text(encoding="utf-8")
    sp_proto = Path(sentencepiece_path).read_bytes()
    bpe = Tokenizer.from_str(bpe_json)
    sp = SentencePieceProcessor(model_proto=sp_proto)
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}

    def decode_a(token_id: int) -> bytes:
        return (
            (bpe.id_to_token(token_id) or "")
            .translate(unicode_to_byte)
            .encode("latin-1", "replace")
        )

    def decode_b(token_id: int) -> bytes:
        piece = sp.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if sp.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    vocabs = [
        list(map(decode_a, range(bpe.get_vocab_size()))),
        list(map(decode_b, range(len(sp)))),
    ]
    can_split_words = not any(map(CROSSES_WORD_BOUNDARY.search, chain(*vocabs)))
    has_ranks = has_rank_ordered_ids(json.loads(bpe_json))
    added_tokens = bpe.get_added_tokens_decoder()
    has_ranks &= all(token.special for token in added_tokens.values())
    ranks = {
        token: token_id
        for token_id, token in enumerate(vocabs[0])
        if has_ranks and token_id not in added_tokens
    }
    token_bytes = [pa.array(vocab, pa.large_binary()) for vocab in vocabs]
    return spark.sparkContext.broadcast(
        (bpe_json, sp_proto, token_bytes, can_split_words, ranks)
    )


def get_offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)


def with_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Return a large binary array that shares the data buffer of ``values`` but uses new ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), values.buffers()[2]]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pretokenize(
    texts: pa.Array, can_split_words: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split space-prefixed texts into dictionary-encoded words, and return them with each text's word offsets.

    If ``can_split_words``, texts are split before each space that follows a one- or two-byte non-whitespace character.
    No token spans these boundaries, so a word has the same tokens in any context. Null and empty texts have no words.
    """
    padded = pa.array(
        [b" " + text if text else b"" for text in texts.cast(pa.binary()).to_pylist()],
        pa.large_binary(),
    )
    text_offsets = get_offsets(padded)
    is_boundary = np.zeros(text_offsets[-1] + 1, bool)
    if can_split_words and text_offsets[-1]:
        data = np.frombuffer(padded.buffers()[2], np.uint8, text_offsets[-1])
        spaces = np.flatnonzero(data == 0x20)
        prev_byte = data[spaces - 1]
        lead_byte = data[spaces - 2]
        is_boundary[spaces] = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
            (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        )
        # B emits no token for a lone space, so keep a trailing space attached to the last word.
        is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pc.dictionary_encode(with_offsets(padded, boundaries)), np.searchsorted(
        boundaries, text_offsets
    )


@dataclass(frozen=True)
class Tokens:
    """One tokenizer's flattened ``ids`` for a batch of texts. ``bounds`` holds each text's start, plus the end."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def encode(
        cls, words: pa.Array, encoder: Callable[[Iterable[str]], list[list[int]]]
    ) -> "Tokens":
        ids, lengths = [np.zeros(0, np.int32)], [0]
        for chunk in slice_by_size(pc.binary_length(words), ENCODED_BYTES):
            encoded = encoder(
                words[chunk].view(pa.large_string()).to_numpy(zero_copy_only=False)
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            lengths.extend(map(len, encoded))
        return cls(np.concatenate(ids), np.cumsum(lengths))

    def spell(self, token_bytes: pa.Array) -> pa.Array:
        """Decode each text by concatenating the bytes of its tokens."""
        decoded = token_bytes.take(self.ids)
        return with_offsets(decoded, get_offsets(decoded)[self.bounds])

    def of_texts(self, word_indices: np.ndarray, word_bounds: np.ndarray) -> "Tokens":
        """Assemble per-text tokens from these per-word tokens."""
        starts = self.bounds[word_indices]
        lengths = self.bounds[word_indices + 1] - starts
        return Tokens(
            self.ids[expand_ranges(starts, lengths)],
            np.append(0, np.cumsum(lengths))[word_bounds],
        )


def find_end_token_indices(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Return the index of the B token that contains the last byte of each A token.

    Both arrays must be ascending and end at the same offset.
    """
    n_tokens = len(a_ends)
    # The padding values never match, so a window can safely extend past the end.
    a_ends = np.pad(a_ends, (0, 2 * LANE_TOKENS), constant_values=-1)
    b_ends = np.pad(b_ends, (0, 2 * LANE_TOKENS))
    i = np.arange(0, n_tokens, LANE_TOKENS)
    j = np.searchsorted(b_ends[: -2 * LANE_TOKENS], a_ends[i])
    stop = np.minimum(i + LANE_TOKENS, n_tokens)
    shifts = np.zeros(n_tokens, np.int64)
    is_visited = np.zeros(n_tokens, bool)
    while len(i):
        shifts[i], is_visited[i] = j - i, True
        a_end, b_end = a_ends[i], b_ends[j]
        i, j = i + (a_end <= b_end), j + (b_end <= a_end)

        on_diagonal = np.flatnonzero(a_end == b_end)
        width = 2
        while len(on_diagonal):
            window = np.arange(width)[:, None]
            is_equal = (
                a_ends[i[on_diagonal] + window] == b_ends[j[on_diagonal] + window]
            )
            run_length = np.minimum(
                np.logical_and.accumulate(is_equal).sum(axis=0), (stop - i)[on_diagonal]
            )
            i[on_diagonal] += run_length
            j[on_diagonal] += run_length
            on_diagonal = on_diagonal[run_length == width]
            width = 2 * width
        if not (is_active := i < stop).all():
            i = i[is_active]
            j = j[is_active]
            stop = stop[is_active]
    # Forward-fill skipped tokens with the shift of the last visited token.
    visited = np.flatnonzero(is_visited)
    return np.arange(n_tokens) + np.repeat(
        shifts[visited], np.diff(visited, append=n_tokens)
    )


@dataclass(frozen=True)
class Alignment:
    """The tokens, groups and links for a batch of texts. Token indices are relative to the whole batch."""

    a: Tokens
    b: Tokens
    last_a: np.ndarray
    last_b: np.ndarray
    group_bounds: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    link_bounds: np.ndarray

    @classmethod
    def of(
        cls, a: Tokens, b: Tokens, a_sizes: np.ndarray, b_sizes: np.ndarray
    ) -> "Alignment":
        a_ends = np.cumsum(a_sizes[a.ids])
        b_ends = np.cumsum(b_sizes[b.ids])
        last_linked_b = find_end_token_indices(a_ends, b_ends)
        is_group_end = a_ends == b_ends[last_linked_b]
        first_linked_b = np.append(0, last_linked_b + is_group_end)[:-1]
        link_counts = last_linked_b - first_linked_b + 1
        last_a = np.flatnonzero(is_group_end)
        link_a = np.repeat(np.arange(len(link_counts)), link_counts)
        link_b = expand_ranges(first_linked_b, link_counts)
        group_bounds = np.searchsorted(last_a, a.bounds)
        link_bounds = np.searchsorted(link_a, a.bounds)
        return cls(
            a,
            b,
            last_a,
            last_linked_b[last_a],
            group_bounds,
            link_a,
            link_b,
            link_bounds,
        )

    def pairs(self) -> np.ndarray:
        """Pack each link's two token ids into a single int64."""
        return self.a.ids[self.link_a].astype(np.int64) << 32 | self.b.ids[self.link_b]

    def group_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return np.diff(self.last_a, prepend=-1), np.diff(self.last_b, prepend=-1)

    def digests(self, id_strings: pa.Array) -> list[str]:
        """Return the SHA-256 of each text's groups, serialized as ``a1,a2|b1;a3|b2``, or '' if it has none."""
        a_codes, b_codes = 3 * self.a.ids, 3 * self.b.ids
        a_codes[self.last_a] += 1
        b_codes[self.last_b] += 2
        is_a = np.repeat(
            np.tile([True, False], len(self.last_a)),
            np.stack(self.group_sizes(), axis=1).ravel(),
        )
        codes = np.empty(len(is_a), np.int32)
        codes[is_a], codes[~is_a] = a_codes, b_codes
        encoded = id_strings.take(codes)
        data = memoryview(encoded.buffers()[2])
        offsets = get_offsets(encoded)[self.a.bounds + self.b.bounds].tolist()
        return [
            sha256(data[start : end - 1]).hexdigest() if end > start else ""
            for start, end in pairwise(offsets)
        ]


def align_batches(
    batches: Iterator[pa.RecordBatch], tokenizers: Broadcast
) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    """Yield slices of each batch with the alignment of their ``text`` column.

    A text that fails to round-trip through either tokenizer gets no tokens.
    """
    bpe_json, sp_proto, token_bytes, can_split_words, ranks = tokenizers.value
    bpe = Tokenizer.from_str(bpe_json)
    sp = SentencePieceProcessor(model_proto=sp_proto)
    bpe.no_truncation()
    bpe.no_padding()
    bpe.encode_special_tokens = True
    fast_bpe = ranks and tiktoken.Encoding(
        "A", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_a(word: str) -> list[int]:
        # Fast path: tiktoken's rank-based merging gives the same ids in a quarter of the time.
        if fast_bpe and PLAIN_WORD.fullmatch(word):
            return fast_bpe.encode_ordinary(word)
        return bpe.encode(word, add_special_tokens=False).ids

    encoders = [
        lambda words: list(map(encode_a, words)),
        lambda words: sp.encode([word[1:] for word in words], num_threads=1),
    ]
    token_sizes = [np.diff(get_offsets(vocab)) for vocab in token_bytes]

    for batch in batches:
        for vocab_chunk in slice_by_size(
            pc.binary_length(batch["text"]), VOCABULARY_BYTES
        ):
            rows = batch[vocab_chunk]
            words, bounds = pretokenize(rows["text"], can_split_words)
            encodings = [
                Tokens.encode(words.dictionary, encoder) for encoder in encoders
            ]
            is_lossless = [
                pc.equal(e.spell(vocab), words.dictionary)
                for e, vocab in zip(encodings, token_bytes)
            ]
            word_indices = words.indices.to_numpy()
            word_counts = np.diff(bounds)
            lossy_positions = np.flatnonzero(
                ~pc.and_(*is_lossless).to_numpy(zero_copy_only=False)[word_indices]
            )
            word_counts[np.searchsorted(bounds, lossy_positions, "right") - 1] = 0
            for chunk in slice_by_size(pc.binary_length(rows["text"]), SLICE_BYTES):
                chunk_ids = word_indices[
                    expand_ranges(bounds[chunk], word_counts[chunk])
                ]
                chunk_bounds = np.append(0, np.cumsum(word_counts[chunk]))
                yield rows[chunk], Alignment.of(
                    *(e.of_texts(chunk_ids, chunk_bounds) for e in encodings),
                    *token_sizes,
                )


def select_texts(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        make_valid_utf8("text").alias("text"),
    )


def align_tokens(docs: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """Align each row of ``docs`` and return its ``doc_id``, ``a_ids``, ``b_ids``, ``groups`` and ``links``.

    A encodes the text with a prefix space, while B adds that space itself. Special tokens are neither added nor
    recognised. A group holds its token counts ``a`` and ``b``, and a link holds the positions of two tokens.

    Null and empty texts, and texts that fail to round-trip, get empty arrays. Texts are never truncated.
    Ids may be null or duplicated, other columns are ignored, and empty input returns no rows.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_pair_lists(bounds: np.ndarray, *arrays: np.ndarray) -> pa.Array:
            pairs = pa.StructArray.from_arrays(
                [array.astype(np.int32) for array in arrays], ["a", "b"]
            )
            return pa.ListArray.from_arrays(bounds, pairs)

        for rows, aligned in align_batches(batches, tokenizers):
            a_start, b_start = (
                np.repeat(t.bounds[:-1], np.diff(aligned.link_bounds))
                for t in (aligned.a, aligned.b)
            )
            columns = {
                "doc_id": rows["doc_id"],
                "a_ids": pa.ListArray.from_arrays(aligned.a.bounds, aligned.a.ids),
                "b_ids": pa.ListArray.from_arrays(aligned.b.bounds, aligned.b.ids),
                "groups": build_pair_lists(
                    aligned.group_bounds, *aligned.group_sizes()
                ),
                "links": build_pair_lists(
                    aligned.link_bounds,
                    aligned.link_a - a_start,
                    aligned.link_b - b_start,
                ),
            }
            yield pa.record_batch(columns)

    pairs_type = "array<struct<a: int, b: int>>"
    schema = f"doc_id long, a_ids array<int>, b_ids array<int>, groups {pairs_type}, links {pairs_type}"
    return select_texts(docs).mapInArrow(align_partition, schema)


def count_links(docs: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """Build the vocabulary mapping: each linked ``a_id`` and ``b_id``, with its ``count`` and an ``is_best`` flag.

    ``is_best`` marks the most frequent pairs for each B id, including ties. Duplicate rows are all counted.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            (
                np.unique_counts(aln.pairs())
                for _, aln in align_batches(batches, tokenizers)
            ),
            32,
        ):
            partial_counts = pa.table(
                list(map(np.concatenate, zip(*chunk))), ["pair", "count"]
            )
            yield from partial_counts.group_by("pair", use_threads=False).aggregate(
                [("count", "sum")]
            ).to_batches()

    a_id = shiftright("pair", 32)
    b_id = F.col("pair").bitwiseAND(2**31 - 1)
    # Each b_id window partition is bounded by the size of A's vocabulary.
    return (
        select_texts(docs)
        .mapInArrow(count_partition, "pair long, count_sum long")
        .groupBy(a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id"))
        .agg(F.sum("count_sum").alias("count"))
        .withColumn(
            "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )
    )


def summarize_alignments(
    docs: DataFrame, tokenizers: Broadcast, counts: DataFrame
) -> DataFrame:
    """Return token, group and link counts, and link frequency statistics, for each row of ``docs``.

    ``n_best`` is the number of links flagged ``is_best`` in ``counts``, and ``count_sum`` totals the counts of all
    the row's links. Pairs missing from ``counts`` contribute zero. A text with no tokens (see ``align_tokens``) gets
    zeros and an empty digest. ``counts`` is broadcast if it has at most ``IN_MEMORY_PAIRS`` rows, and is otherwise
    joined to the links, with the same result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    pair = (
        shiftleft(F.col("a_id").cast("long"), 32).bitwiseOR(F.col("b_id")).alias("pair")
    )
    counts = counts.select(pair, "count", "is_best").checkpoint()
    can_broadcast = counts.count() <= IN_MEMORY_PAIRS
    lookup = spark.sparkContext.broadcast(
        [c.to_numpy() for c in counts.where(lit(can_broadcast)).toArrow().columns]
    )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_index, count, is_best = pd.Index(lookup.value[0]), *(
            np.append(values, 0) for values in lookup.value[1:]
        )
        max_vocab_size = max(map(len, tokenizers.value[2]))
        id_strings = pa.array(
            [f"{i}{sep}" for i in range(max_vocab_size) for sep in ",|;"],
            pa.large_binary(),
        )
        for rows, aligned in align_batches(batches, tokenizers):
            positions = pair_index.get_indexer(aligned.pairs())
            sizes = map(
                np.diff,
                (
                    aligned.a.bounds,
                    aligned.b.bounds,
                    aligned.group_bounds,
                    aligned.link_bounds,
                ),
            )
            sums = [
                np.diff(np.append(0, np.cumsum(col[positions]))[aligned.link_bounds])
                for col in (is_best, count)
            ]
            yield pa.record_batch(
                [rows["doc_id"], *sizes, *sums, aligned.digests(id_strings)],
                schema=SUMMARY_SCHEMA,
            )

    if can_broadcast:
        return select_texts(docs).mapInArrow(
            summarize, from_arrow_schema(SUMMARY_SCHEMA)
        )

    def collect_row_ids_by_pair(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, aligned in align_batches(batches, tokenizers):
            row_ids = np.repeat(rows["doc_id"].to_numpy(), np.diff(aligned.link_bounds))
            by_pair = pa.table({"pair": aligned.pairs(), "row_id": row_ids}).group_by(
                "pair", use_threads=False
            )
            yield from by_pair.aggregate([("row_id", "list")]).to_batches()

    # Checkpoint the nondeterministic row ids so that they stay stable across task retries.
    indexed_docs = docs.select(
        monotonically_increasing_id().alias("row_id"), "doc_id", "text"
    ).checkpoint()
    # Pre-aggregate to one row per pair and slice, so that frequent pairs do not skew the join.
    link_stats = (
        select_texts(indexed_docs, "row_id")
        .mapInArrow(collect_row_ids_by_pair, "pair long, row_id_list array<long>")
        .join(counts, "pair")
        .select(explode("row_id_list").alias("row_id"), "count", "is_best")
        .groupBy("row_id")
        .agg(count_if("is_best").alias("best"), F.sum("count").alias("total"))
    )
    summaries = select_texts(indexed_docs, "row_id").mapInArrow(
        summarize, from_arrow_schema(SUMMARY_SCHEMA)
    )
    return (
        summaries.withColumnRenamed("doc_id", "row_id")
        .join(indexed_docs.select("row_id", F.col("doc_id").cast("long")), "row_id")
        .join(link_stats, "row_id", "left")
        .withColumns({"n_best": zeroifnull("best"), "count_sum": zeroifnull("total")})
        .select(*summaries.columns)
    )


def alignment_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarize each document's alignment between two public tokenizers, using corpus-wide link counts.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = load_tokenizers(
        spark, f"{model_dir}/byte_bpe_50k.json", f"{model_dir}/piece_bpe_32k.model"
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return summarize_alignments(docs, tokenizers, count_links(docs, tokenizers))
