"""Shared helpers for corpus jobs: tokenization, array ranges, and joining a plan back to its documents."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, xxhash64

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
# Rows that share a join key, such as duplicate texts, are spread over up to this many salts to limit skew.
NUM_JOIN_SALTS = 1024


def slice_by_size(sizes: pa.Array, target_size: int) -> Iterator[slice]:
    """Split a batch into row slices whose ``sizes`` sum to about ``target_size``, to bound intermediate arrays."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy()) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize UTF-8 ``texts``, returning the vocabulary and each word's vocabulary index and row index, in order."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = word_lists.flatten()
    # Leading or trailing whitespace yields an empty word.
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    encoded = pc.dictionary_encode(words.filter(is_nonempty))
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across tasks."""
    word_bytes = words.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def document_key() -> Column:
    """Build a key that identifies a document even when ``doc_id`` is null or shared by several texts."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def join_documents(plan: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each row of ``plan`` to its document's columns on ``document_key``.

    Jobs work on narrow rows and shuffle the texts only once, here. ``docs`` is deduplicated on ``doc_id``
    and ``text``, so the result has exactly the rows of ``plan``. If a column name appears in both,
    the column from ``plan`` takes precedence. The join key is dropped.
    """
    plan_columns = [name for name in plan.columns if name != "document_key"]
    unique_docs = docs.select(
        document_key().alias("document_key"), struct("*").alias("document")
    ).dropDuplicates(["document_key"])
    doc_columns = [
        col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in plan_columns
    ]
    return plan.join(unique_docs, "document_key").select(*doc_columns, *plan_columns)
