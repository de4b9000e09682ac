"""Weighted MinHash document fingerprints (consistent weighted sampling), using only built-in DataFrame functions.

A text is a bag of lowercase words weighted by term frequency. Following Ioffe (2010), r and c are drawn from
Gamma(2, 1) and b from Uniform(0, 1), seeded by the word and the sample index, to give each word a hash value a:

    t = floor(ln(weight) / r + b),    a = c / exp(r * (t - b + 1)).

The sample is the word and step t with the minimum hash value. The probability that two texts get the same sample
equals their generalised Jaccard similarity: the sum of the minimum weights over the sum of the maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    collect_list,
    concat,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from forwardbook.llm.texts import WORD

# Samples per band. Banding keeps the generated code small enough for the JVM to compile.
BAND_SAMPLES = 16
SAMPLE_DIGITS = 4
# The minimum hash value is exponentially distributed, with the text's total weight as its rate. It exceeds this
# multiple of its mean once in 10 ** 10 samples, so values guaranteed to be higher can be pruned.
HASH_VALUE_CEILING = 24.0


def uniform_from_hash(hash_col: Column, bit_offset: int, n_bits: int) -> Column:
    """Map a range of hash bits to a uniform value in the open interval (0, 1)."""
    return (
        shiftrightunsigned(hash_col, bit_offset).bitwiseAND((1 << n_bits) - 1) + 0.5
    ) * 2.0**-n_bits


def weighted_minhash_value(seed: Column, weight: Column, ceiling: Column) -> Column:
    """Compute a word's weighted MinHash value from its hash ``seed``. Values above ``ceiling`` may be null.

    A Gamma(2, 1) variate is -ln of the product of two uniform variates. With r = -ln(u2 * u1), the ratio
    b = -ln(u2) / r is uniform and independent of r, and the hash value becomes c * u1 * (u2 * u1) ** t.
    This form prunes most words without evaluating a logarithm, because c is at least 1 - product.
    """
    u1 = uniform_from_hash(seed, 32, 32)
    u2 = uniform_from_hash(xxhash64(seed), 32, 32)
    product = uniform_from_hash(seed, 16, 16) * uniform_from_hash(seed, 0, 16)
    r, c = -log(u2 * u1), -log(product)
    step = floor(log(weight / u2) / r)
    is_step_zero = weight * u1 < 1
    return when(is_step_zero, when((1 - product) * u1 < ceiling, c * u1)).when(
        (1 - product) * u1 * u2 < ceiling * weight, c * u1 * F.pow(u2 * u1, step)
    )


def compute_weighted_fingerprints(
    docs: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    bands: int = 4,
    bid_ceiling: float = HASH_VALUE_CEILING,
) -> DataFrame:
    """Return one row per key with a hex ``fingerprint`` of its full ``text``, at 16 samples per band.

    Null and blank texts share one fingerprint, distinct from all others. Null is a valid key. Rows with the same
    key are merged into one document using each word's maximum count, so duplicate rows have no effect.
    Other columns are ignored, and empty input returns no rows.

    Hash values guaranteed to exceed ``bid_ceiling`` times the expected minimum are pruned. Infinity disables pruning.
    """
    key_aliases = [f"key_{i}" for i in range(len(key_cols))]
    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(WORD), 0)
    hashes, ends = F.col("hashes"), F.col("ends")

    # Count words by run-length encoding each row's sorted hashes, which avoids shuffling the words.
    positions = when(size(hashes) > 0, sequence(lit(1), size(hashes)))
    run_ends = F.filter(
        positions, lambda pos: ~element_at(hashes, pos).eqNullSafe(get(hashes, pos))
    )
    runs = transform(
        ends,
        lambda end, i: struct(
            element_at(hashes, end).alias("word"),
            (end - coalesce(get(ends, i - 1), lit(0))).alias("weight"),
        ),
    )
    word_counts = (
        docs.select(
            *key_cols, sort_array(transform(words, lambda word: xxhash64(word)))
        )
        .toDF(*key_aliases, "hashes")
        .withColumn("ends", run_ends)
        .select(
            *key_aliases,
            (bid_ceiling / greatest(size(hashes), lit(1))).alias("ceiling"),
            runs.alias("bag"),
        )
    )

    sample_cols = [f"sample_{i}" for i in range(BAND_SAMPLES)]
    min_hashes = (
        word_counts.withColumn("band", explode(lit(list(range(bands)))))
        .select(*key_aliases, "band", "ceiling", inline_outer("bag"))
        .withColumn("seed", xxhash64("band", "word"))
        .withColumns(
            {
                c: xxhash64(F.col("seed").bitwiseXOR(i))
                for i, c in enumerate(sample_cols)
            }
        )
        .groupBy(*key_aliases, "band")
        .agg(
            *[
                F.min(
                    weighted_minhash_value(F.col(c), F.col("weight"), F.col("ceiling"))
                ).alias(c)
                for c in sample_cols
            ]
        )
    )
    # A hash value depends only on the word and its step, so the minimum value identifies the sample.
    digits = [
        substring(lpad(F.hex(xxhash64(c)), 16, "0"), 1, SAMPLE_DIGITS)
        for c in sample_cols
    ]
    sorted_bands = sort_array(collect_list(struct("band", "digits")))
    return (
        min_hashes.select(*key_aliases, "band", lower(concat(*digits)).alias("digits"))
        .groupBy(*key_aliases)
        .agg(array_join(sorted_bands["digits"], ""))
        .toDF(*key_cols, "fingerprint")
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    left_samples, right_samples = (
        regexp_extract_all(col, lit("." * SAMPLE_DIGITS), 0) for col in (left, right)
    )
    matches = array_remove(
        zip_with(left_samples, right_samples, lambda x, y: x == y), False
    )
    return array_size(matches) * SAMPLE_DIGITS / length(left)


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 64-sample fingerprint per document. ``estimate_similarity`` can compare any two, even across runs."""
    return compute_weighted_fingerprints(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
