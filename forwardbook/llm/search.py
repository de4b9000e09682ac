"""Exact maximum inner product search (MIPS), pruned by vector norms and partial inner products.

Items are scanned in descending norm order. Cauchy-Schwarz bounds a score by the product of the two norms, so a
query terminates once that falls below its k-th best score. Vectors are first rotated onto the items' singular
vectors, which concentrates most of their energy in the leading components. The inner product over those, plus
the product of the residual norms, gives a second upper bound. Only pairs that pass both bounds are scored in full.

Spark partitions items and queries into blocks of bounded size, and each task searches an item block with a query block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    get,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from forwardbook.sources.store import ensure_checkpoint_dir

# Items are bucketed by norm into bands spanning a factor of 2 ** (1 / 16). Long components allow about 1,100 bands.
BANDS_PER_DOUBLING = 16
# Fraction of the sum of the singular values that the leading components must cover.
LEADING_SHARE = 0.75
# Bounds are widened by this fraction of the product of the norms, which far exceeds any rounding error.
ROUNDING_MARGIN = 1e-9
# Bounds are computed for this many queries and items at a time.
STRIP_ROWS = 1024
# At most this many components are rotated. Any further ones only add to a vector's residual.
ROTATED_COMPONENTS = 2048
MATCHES = "query_id long, vec_id long, score long"


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``width`` components."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def compute_singular_vectors(items: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors as columns, by descending singular value, and the leading component count."""

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            matrix = to_padded_matrix(batch["vector"], width).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch([np.arange(gram.size), gram.ravel()], ["cell", "value"])

    cells = items.select("vector").mapInArrow(
        compute_gram_matrix, "cell long, value double"
    )
    sums = (
        cells.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    rotation, eigenvalues, _ = np.linalg.svd(
        sums["value"].to_numpy().reshape(width, width)
    )
    singular_cumsum = np.cumsum(np.sqrt(eigenvalues))
    return (
        rotation,
        int(np.searchsorted(singular_cumsum, LEADING_SHARE * singular_cumsum[-1])) + 1,
    )


def search_block(
    queries: pa.Table, items: pa.Table, rotation: np.ndarray, num_leading: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` items in one block, pruning those that cannot reach its ``floor`` score."""

    def prepare_vectors(table: pa.Table) -> tuple:
        vectors = to_padded_matrix(table["vector"], len(rotation))
        rotated = vectors @ rotation
        residuals = np.linalg.norm(rotated[:, num_leading:], axis=1)
        tail_rows = np.flatnonzero(
            pc.list_value_length(table["vector"]).to_numpy() > len(rotation)
        ).tolist()
        tails = {
            row: table["vector"][row].values.to_numpy()[len(rotation) :]
            for row in tail_rows
        }
        residuals[tail_rows] = np.hypot(
            residuals[tail_rows], [np.linalg.norm(tail) for tail in tails.values()]
        )
        return (
            vectors,
            table["length"].to_numpy(),
            rotated[:, :num_leading],
            residuals,
            tails,
        )

    def compute_scores(
        query_idx: int, candidates: np.ndarray, dtype: type
    ) -> np.ndarray:
        scores = item_vectors[candidates] @ query_vectors[query_idx].astype(dtype)
        if query_idx in query_tails:
            for i, item_idx in enumerate(candidates.tolist()):
                if item_idx in item_tails:
                    shorter, longer = sorted(
                        [query_tails[query_idx], item_tails[item_idx]], key=len
                    )
                    scores[i] += longer[: len(shorter)] @ shorter.astype(dtype)
        return scores

    items = items.sort_by([("length", "descending")])
    query_ids = queries["query_id"].to_numpy()
    item_ids = items["vec_id"].to_numpy()
    query_vectors, query_norms, query_heads, query_resids, query_tails = (
        prepare_vectors(queries)
    )
    item_vectors, item_norms, item_heads, item_resids, item_tails = prepare_vectors(
        items
    )
    thresholds = queries["floor"].to_numpy().copy()
    top_k = [np.empty((2, 0), np.int64)] * len(query_ids)

    for query_start in range(0, len(query_ids), STRIP_ROWS):
        active = np.arange(query_start, min(query_start + STRIP_ROWS, len(query_ids)))
        for item_start in range(0, len(item_ids), STRIP_ROWS):
            norm_bounds = query_norms[active] * item_norms[item_start]
            meets_threshold = norm_bounds * (1 + ROUNDING_MARGIN) >= thresholds[active]
            active = active[meets_threshold]
            norm_bounds = norm_bounds[meets_threshold]
            if not len(active):
                break
            chunk = slice(item_start, item_start + STRIP_ROWS)
            bounds = query_heads[active] @ item_heads[chunk].T + np.outer(
                query_resids[active], item_resids[chunk]
            )
            is_candidate = (
                bounds >= (thresholds[active] - ROUNDING_MARGIN * norm_bounds)[:, None]
            )
            is_candidate &= query_ids[active, None] != item_ids[chunk]
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                query_idx, candidates = active[row], item_start + np.flatnonzero(
                    is_candidate[row]
                )
                if (
                    norm_bounds[row] >= 2**63
                    and np.abs(compute_scores(query_idx, candidates, float)).max()
                    >= 2**63
                ):
                    raise OverflowError(
                        f"A score of query {query_ids[query_idx]} does not fit into 64 bits"
                    )
                scored = [
                    item_ids[candidates],
                    compute_scores(query_idx, candidates, np.int64),
                ]
                ids, scores = matches = np.hstack([top_k[query_idx], scored])
                top_k[query_idx] = matches[:, np.lexsort((ids, -scores))[:k]]
                if len(ids) >= k:
                    thresholds[query_idx] = max(
                        thresholds[query_idx], top_k[query_idx][1, -1]
                    )

    ids, scores = np.hstack([np.empty((2, 0), np.int64), *top_k])
    counts = np.array([matches.shape[1] for matches in top_k], np.int64)
    return pa.table(
        {"query_id": np.repeat(query_ids, counts), "vec_id": ids, "score": scores}
    )


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int = 20, block_rows: int = 50_000
) -> DataFrame:
    """Return the top ``k`` ``items`` (vec_id, vector) by inner product for each of the ``queries`` (query_id, vector).

    Vectors are integer arrays, so scores are exact. The result has ``query_id``, ``rank`` (starting at 1),
    ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``, and a query never matches the item with the same
    id. Rows with a null id, vector or component are dropped, identical rows are deduplicated, and shorter
    vectors are zero-padded. A score that overflows 64 bits raises an error rather than giving a wrong result.
    Other columns are ignored regardless of their names. If either input is empty, the result is empty.
    """
    spark = items.sparkSession
    ensure_checkpoint_dir(spark)

    def clean_and_add_norm(df: DataFrame, id_column: str) -> DataFrame:
        return (
            df.select(col(id_column).cast("long"), col("vector").cast("array<long>"))
            .filter(
                col(id_column).isNotNull() & forall("vector", lambda x: x.isNotNull())
            )
            .distinct()
            .withColumn(
                "length",
                sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * (x * 1.0))),
            )
            .checkpoint()
        )

    queries = clean_and_add_norm(queries, "query_id")
    items = clean_and_add_norm(items, "vec_id")
    items = items.withColumn(
        "band", floor(BANDS_PER_DOUBLING * log2(col("length") + 1))
    )
    band_stats = (
        items.groupBy("band")
        .agg(count("*"), F.max("length"), F.sum(size("vector")))
        .collect()
    )
    if not band_stats:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    bands, counts, max_norms, component_counts = (
        list(column) for column in zip(*sorted(band_stats, reverse=True))
    )
    # Size the rotation by the mean dimension, so a few very high-dimensional vectors only cost their own size.
    mean_dim = math.ceil(sum(component_counts) / sum(counts))
    rotation, num_leading = compute_singular_vectors(
        items, min(max(mean_dim, 1), ROTATED_COMPONENTS)
    )

    # Bands get consecutive position ranges in descending norm order, and items are hashed within their band's range.
    # Small inputs use small blocks so that all executors get work.
    min_blocks = math.isqrt(int(spark.conf.get("spark.sql.shuffle.partitions"))) + 1
    items_per_block = min(block_rows, math.ceil(sum(counts) / min_blocks))
    num_query_blocks = max(min_blocks, math.ceil(queries.count() / block_rows))
    band_ends = np.cumsum(counts).tolist()
    band_idx = array_position(lit(bands), col("band")).cast("int") - 1
    position = (
        lit(band_ends)[band_idx] - 1 - pmod(xxhash64("vec_id"), lit(counts)[band_idx])
    )
    items = items.withColumn("item_block", floor(position / items_per_block))
    queries = queries.withColumn(
        "query_block", pmod(xxhash64("query_id"), lit(num_query_blocks))
    )

    keys = ["item_block", "query_block"]

    def search_block_pairs(query_df: DataFrame, item_df: DataFrame) -> DataFrame:
        return (
            query_df.select(
                *[col(key).alias(f"own_{key}") for key in keys],
                "query_id",
                "vector",
                "length",
                "floor",
            )
            .groupBy(*[f"own_{key}" for key in keys])
            .cogroup(item_df.select(*keys, "vec_id", "vector", "length").groupBy(*keys))
            .applyInArrow(
                lambda left, right: search_block(left, right, rotation, num_leading, k),
                MATCHES,
            )
        )

    # Search the highest-norm block first to get a score threshold per query, then skip blocks that cannot reach it.
    all_query_blocks = explode(sequence(lit(0).cast("long"), lit(num_query_blocks - 1)))
    seed_matches = search_block_pairs(
        queries.withColumns(
            {"item_block": lit(0).cast("long"), "floor": lit(-math.inf)}
        ),
        items.filter(col("item_block") == 0).withColumn(
            "query_block", all_query_blocks
        ),
    ).checkpoint()
    thresholds = seed_matches.groupBy("query_id").agg(
        when(count("*") >= k, F.min("score") * 1.0).alias("floor")
    )
    norm_with_margin = col("length") * (1 + ROUNDING_MARGIN)
    candidate_norms = F.filter(
        lit(max_norms), lambda item_norm: item_norm * norm_with_margin >= col("floor")
    )
    last_block = floor(
        (get(lit(band_ends), size(candidate_norms) - 1) - 1) / items_per_block
    )
    remaining_queries = (
        queries.join(thresholds, "query_id", "left")
        .fillna({"floor": -math.inf})
        .withColumn("last_block", last_block)
        .filter(col("last_block") >= 1)
        .withColumn("item_block", explode(sequence(lit(1).cast("long"), "last_block")))
    )
    candidate_items = items.join(
        remaining_queries.select(*keys).distinct(), "item_block"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        seed_matches.unionByName(search_block_pairs(remaining_queries, candidate_items))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches among all embeddings for every twentieth id, quantizing components to steps of 1/64.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vectors = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .filter(forall("embedding", lambda x: F.abs(x) < math.inf))
        .select(
            "vec_id",
            transform("embedding", lambda x: floor(x.cast("double") * 64)).alias(
                "vector"
            ),
        )
    )
    queries = vectors.filter(col("vec_id") % 20 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_inner_products(queries, vectors, k=20)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""
