"""Merkle manifest for a dataset: a root hash that commits to every row, and a short inclusion proof per row.

Rows are grouped, by language by default. Each group has its own tree with leaves ordered by ``doc_id``, and the
groups' subroots form the leaves of a top-level tree.

1. Each group's ids are aggregated into a sparse bitmap that stores only nonzero 64-bit words.
2. A rank directory of popcounts records how many ids precede each word. A row's leaf position is then a rank
   query, that count plus the popcount of the lower bits in its word, so the rows never need sorting.
3. Each position maps to a block and a slot. Each block's slot array is reduced by several levels within one row,
   and the block roots become the next tier's nodes. Proofs propagate back down the same way, once per block.

No shuffle key holds more than one directory page, regardless of group size. Text is hashed at read time and
never shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from forwardbook.sources.store import ensure_checkpoint_dir

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WORD_BITS = 6
# A rank directory page covers 2 ** PAGE_BITS words, or that many pages of the level below.
PAGE_BITS = 10
# Each block covers as many tree levels as fit in this many slots.
BLOCK_SLOTS = 64
PROOF_TYPE = "array<struct<before: string, after: string>>"


def leaf_hash(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row's ``fields``, each encoded as '<byte length>:<value>', or '-' if null."""

    def encode_field(name: str) -> Column:
        value = col(name).cast("string")
        return coalesce(
            concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
        )

    return sha2(concat(*map(encode_field, fields)), 256)


def with_prefix_counts(entries: DataFrame, key_span: int) -> DataFrame:
    """Add ``before`` (id count preceding each key) and ``width`` (id count per tree) to ``entries`` (tree, key, ids).

    ``key_span`` is the distance between the smallest and largest key. It determines the number of directory levels.
    """
    if key_span < 1 << PAGE_BITS:
        tree_window = Window.partitionBy("tree")
        prefix_count = F.sum("ids").over(tree_window.orderBy("key")) - col("ids")
        return entries.withColumns(
            {"before": prefix_count, "width": F.sum("ids").over(tree_window)}
        )
    entries = entries.withColumn("page", shiftright("key", PAGE_BITS))
    page_totals = entries.groupBy("tree", col("page").alias("key")).agg(
        F.sum("ids").alias("ids")
    )
    pages = (
        with_prefix_counts(page_totals, (key_span >> PAGE_BITS) + 1)
        .drop("ids")
        .withColumnRenamed("key", "page")
    )
    offset_in_page = F.sum("ids").over(
        Window.partitionBy("tree", "page").orderBy("key")
    ) - col("ids")
    return (
        entries.join(pages, ["tree", "page"])
        .withColumn("before", col("before") + offset_in_page)
        .drop("page")
    )


def with_ranks(df: DataFrame) -> tuple[DataFrame, int]:
    """Add each id's ``position`` in its tree and the tree's ``width`` to ``df``, which must be unique on (tree, id).

    Also returns the maximum width. ``df`` is read several times, so it should be checkpointed.
    """
    stats = df.groupBy("tree").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("ids")
    )
    min_id, max_id, max_width = (
        value or 0
        for value in stats.agg(F.min("low"), F.max("high"), F.max("ids")).first()
    )

    bit_index = pmod("id", lit(1 << WORD_BITS)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    lower_bits_mask = bitwise_not(
        call_function("shiftleft", lit(-1).cast("long"), bit_index)
    )
    keyed = df.withColumn("key", shiftright("id", WORD_BITS))
    bitmaps = (
        keyed.groupBy("tree", "key")
        .agg(bit_or(bit_mask).alias("word"))
        .withColumn("ids", bit_count("word"))
    )
    rank_directory = with_prefix_counts(
        bitmaps, (max_id >> WORD_BITS) - (min_id >> WORD_BITS)
    )
    rank = col("before") + bit_count(col("word").bitwiseAND(lower_bits_mask))
    return (
        keyed.join(rank_directory, ["tree", "key"]).select(
            *df.columns, rank.alias("position"), "width"
        ),
        max_width,
    )


def build_merkle_proofs(
    nodes: DataFrame,
    max_width: int,
    arity: int,
    finalize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Hash ``nodes`` (tree, position, width, node, item) up to each tree's root and add each node's ``proof``.

    ``finalize`` takes the tree roots (tree, node) and returns the rest of the ``proof`` above each one, plus the
    resulting root hashes as the struct ``tops``. The result has tree, position, node, item, proof and tops.
    """
    num_levels = max(
        1, sum(arity**level <= BLOCK_SLOTS for level in range(1, BLOCK_SLOTS))
    )
    num_slots = arity**num_levels

    def should_reduce(level: int) -> Column:
        # Use the tree's width, not the block's: a block's only node is still rehashed if its level has other nodes.
        return col("width") > arity**level

    def concat_hashes(level: int, start: Column, count: Column | int) -> Column:
        return array_join(F.slice(f"level_{level}", start + 1, count), "")

    def compute_parent_hashes(level: int) -> Column:
        starts = sequence(lit(0), size(f"level_{level}") - 1, lit(arity))
        parents = transform(
            starts, lambda start: sha2(concat_hashes(level, start, arity), 256)
        )
        return when(should_reduce(level), parents).otherwise(col(f"level_{level}"))

    def build_step(slot: Column, level: int) -> Column:
        index = floor(slot / arity**level).cast("int")
        left_siblings = concat_hashes(
            level, index - index % arity, index % arity
        ).alias("before")
        right_siblings = concat_hashes(
            level, index + 1, arity - 1 - index % arity
        ).alias("after")
        return when(should_reduce(level), struct(left_siblings, right_siblings))

    def with_proof(entry: Column, slot: Column) -> Column:
        proof = concat(
            array_compact(
                array(*[build_step(slot, level) for level in range(num_levels)])
            ),
            col("proof"),
        )
        position = (col("block") * num_slots + slot).alias("position")
        return struct(
            position,
            entry.node.alias("node"),
            entry["item"].alias("item"),
            proof.alias("proof"),
        )

    slot_entry = struct(
        (col("position") % num_slots).cast("int"), struct("node", "item")
    )
    blocks = (
        nodes.groupBy(
            "tree",
            "width",
            call_function("div", "position", lit(num_slots)).alias("block"),
        )
        .agg(map_from_entries(collect_list(slot_entry)).alias("slots"))
        .withColumn(
            "slots",
            transform(
                sequence(lit(0), size("slots") - 1), lambda slot: col("slots")[slot]
            ),
        )
        .withColumn("level_0", col("slots.node"))
    )
    for level in range(num_levels):
        blocks = blocks.withColumn(f"level_{level + 1}", compute_parent_hashes(level))
    blocks = blocks.checkpoint()

    width = call_function("div", col("width") + num_slots - 1, lit(num_slots)).alias(
        "width"
    )
    parents = blocks.select(
        "tree",
        col("block").alias("position"),
        width,
        col(f"level_{num_levels}")[0].alias("node"),
    )
    if max_width > num_slots:
        parent_proofs = build_merkle_proofs(
            parents.withColumn("item", lit(0)),
            -(-max_width // num_slots),
            arity,
            finalize,
        )
    else:
        parent_proofs = finalize(parents.select("tree", "node")).withColumn(
            "position", lit(0)
        )
    parent_proofs = parent_proofs.select(
        "tree", col("position").alias("block"), "proof", "tops"
    )
    return blocks.join(parent_proofs, ["tree", "block"]).select(
        "tree", "tops", inline(transform("slots", with_proof))
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    group_by: str = "lang",
    arity: int = 2,
) -> DataFrame:
    """Return each document's ``group``, ``doc_id``, ``position``, ``leaf``, ``proof``, ``subroot`` and ``root``.

    While a level has multiple nodes, each chunk of ``arity`` nodes (the last may be shorter) is replaced by the
    SHA-256 of their concatenated hex digests. Groups are ordered by value, nulls first. A ``proof`` has one step
    per level, from leaf to root, holding the sibling digests ``before`` and ``after`` the node.

    Null is a valid group and a valid value for any field except the id. The bitmap has one bit per id, so duplicate
    ids within a group are deduplicated to the smallest leaf hash, and rows with a null id are dropped. Empty and
    very long texts are hashed in full, extra columns are ignored, and empty input returns no rows.
    """
    if arity < 2:
        raise ValueError("A node needs at least two children")
    ensure_checkpoint_dir(docs.sparkSession)
    # Wrap the group in a struct so that null groups match in joins and sort first.
    tree_key = struct(col(group_by).alias("group")).alias("tree")
    leaves = (
        docs.filter(col("doc_id").isNotNull())
        .select(
            tree_key,
            col("doc_id").cast("long").alias("id"),
            leaf_hash(fields).alias("node"),
        )
        .groupBy("tree", "id")
        .agg(F.min("node").alias("node"))
        .checkpoint()
    )

    def finalize_root(roots: DataFrame) -> DataFrame:
        return roots.withColumns(
            {
                "proof": array().cast(PROOF_TYPE),
                "tops": struct(col("node").alias("root")),
            }
        )

    def merge_subroots(subroots: DataFrame) -> DataFrame:
        # Sorted groups get increasing but non-contiguous ids, which a second bitmap converts to dense ranks.
        indexed = subroots.orderBy("tree").select(
            col("tree").alias("item"),
            "node",
            lit(0).alias("tree"),
            monotonically_increasing_id().alias("id"),
        )
        return build_merkle_proofs(
            *with_ranks(indexed.checkpoint()), arity, finalize_root
        ).select(
            col("item").alias("tree"),
            "proof",
            struct(col("node").alias("subroot"), "tops.root").alias("tops"),
        )

    ranked, max_width = with_ranks(leaves)
    return build_merkle_proofs(
        ranked.withColumnRenamed("id", "item"), max_width, arity, merge_subroots
    ).select(
        "tree.group",
        col("item").alias("doc_id"),
        "position",
        col("node").alias("leaf"),
        "proof",
        "tops.*",
    )


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    group_by: str = "lang",
) -> DataFrame:
    """Return the ``manifest`` entry, recomputed ``folded_root`` and ``verified`` flag for each row of ``docs``.

    Each row is rehashed and folded with the sibling hashes in its proof. The result matches the manifest's root
    only if its ``fields`` are unchanged. Rows missing from the manifest get nulls and fail verification.
    """
    hashed_docs = docs.select(
        col(group_by).alias("own_group"), "doc_id", leaf_hash(fields).alias("own_leaf")
    )
    manifest_entries = manifest.withColumnRenamed("doc_id", "listed_id")
    join_cond = (col("doc_id") == col("listed_id")) & col("own_group").eqNullSafe(
        col("group")
    )
    computed_root = aggregate(
        "proof",
        "own_leaf",
        lambda acc, step: sha2(concat(step.before, acc, step.after), 256),
    )
    return (
        hashed_docs.join(manifest_entries, join_cond, "left")
        .withColumns({"group": col("own_group"), "folded_root": computed_root})
        .withColumn("verified", (col("folded_root") == col("root")).eqNullSafe(True))
        .select(*manifest.columns, "folded_root", "verified")
    )


def audit_documents(original_docs: DataFrame, current_docs: DataFrame) -> DataFrame:
    """Verify ``current_docs`` against the manifest of ``original_docs``, reporting each proof as a SHA-256 digest."""
    sibling_hashes = array_join(
        transform("proof", lambda step: concat(step.before, step.after)), ""
    )
    return verify_documents(current_docs, build_manifest(original_docs)).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(sibling_hashes, 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest for the documents table, with one tree per language."""
    return build_manifest(spark.read.parquet(f"{data_dir}/documents.parquet"))
