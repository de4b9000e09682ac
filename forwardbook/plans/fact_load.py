"""Load the fact tables: merge a batch of change-feed rows into a store, and audit or repair the result.

A merge first computes all changes and checkpoints them. It then reads the key ranges of the affected
months once, stages their new contents, and publishes them: both fact tables first, and the booking state
last. If a merge fails before staging completes, the tables are unchanged. If it fails later, the next job
finishes publishing before doing anything else. A tenant's initial load has nothing to read or replace,
so its staged files are moved into the tables instead of being rewritten.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode_outer,
    inline,
    last_day,
    lit,
    nullif,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from forwardbook.functions.groups import with_group_totals
from forwardbook.functions.rules import is_valid_header, is_applicable_header
from forwardbook.functions.screens import (
    build_bitmap,
    bitmap_join_condition,
    max_bitmap_words,
)
from forwardbook.operators.bookings import (
    assemble_versions,
    estimate_booking_sizes,
    build_facts,
    fact_attributes,
    split_by_crowding,
)
from forwardbook.operators.changes import classify_versions, with_state
from forwardbook.operators.validation import find_rejects, version_rejects
from forwardbook.schemas import (
    BOOKING_KEY,
    COUNTRY_COLUMNS,
    COUNTRY_FEED,
    FEEDS,
    HEADER_FEED,
    RAW_FEED_ROWS,
    TAG_FEED,
    VERSION_KEY,
)
from forwardbook.sources.extracts import (
    read_changes,
    record_load,
    read_stored_watermarks,
    conform_raw_rows,
)
from forwardbook.sources.lookup import BatchKeys, look_up_state
from forwardbook.sources.store import (
    BOOKING_STATE,
    BROADCAST_ROW_LIMIT,
    CANCELLED_BOOKINGS,
    COUNTRY_FACTS,
    QUARANTINE,
    RAW_QUARANTINE,
    TAG_FACTS,
    Partition,
    Table,
    insert_new_tenants_staged,
    append_rows,
    ensure_checkpoint_dir,
    recover_interrupted_writes,
    key_range,
    list_partitions,
    new_output_dir,
    read_partitions,
    read_table,
    replace_partitions_staged,
    run_concurrently,
    list_tenant_paths,
)

MERGED_TABLES = (COUNTRY_FACTS, TAG_FACTS, BOOKING_STATE)
# Columns needed to build a version's fact rows.
FACT_INPUTS = [
    "booking_date",
    "departure_date",
    "tour_type",
    "tour_generic_code",
    "countries",
    "tags",
]
# Columns of a booking's change record, in addition to its modification time.
CHANGE_COLUMNS = [
    "alters_facts",
    "months",
    "booking_month",
    "is_live",
    "data_hash",
    "created_on",
    "updated_on",
]
# Deduplication key for quarantined rows.
REJECT_KEY = ["row_seq", "tenant_id", "reason", "modified_at"]
# Approximate maximum number of bookings that one task sorts and writes during an initial load.
TASK_BOOKINGS = 250_000


class MergePlan(NamedTuple):
    """The plan for a batch: per-version outcomes, changes (see ``plan_merge``) and rejected rows."""

    outcomes: DataFrame
    changes: DataFrame
    rejects: DataFrame


def stored_state(store: str, headers: DataFrame) -> DataFrame:
    """Look up the stored state of bookings with valid headers, after recovering their tenants' interrupted writes."""
    keys = BatchKeys.of(headers.filter(is_valid_header()))
    recover_interrupted_writes(headers.sparkSession, store, keys.tenants)
    return look_up_state(store, keys)


def net_changes(versions: DataFrame, crowded: bool) -> DataFrame:
    """Classify versions already joined to their ``state``, and add columns for each booking's net change.

    The net change is on the booking's last applicable version, which ``is_change`` flags if the state needs updating.
    """
    outcome = col("outcome")
    modified_at = col("modified_at")
    is_applicable = ~outcome.isin("errors", "stale")
    is_live = outcome.isin("A", "B", "C", "D")
    aggregates = {
        "first_saved_at": F.min(when(is_applicable, modified_at)),
        "last_saved_at": F.max(when(is_applicable, modified_at)),
        "alters_facts": bool_or(outcome.isin("A", "C", "D", "E")),
        "created_on": F.max(when(outcome == "A", modified_at)),
        "updated_on": F.max(when(outcome.isin("A", "C", "D"), modified_at)),
        # Include intermediate months: an interrupted attempt may have written the booking there.
        "months": collect_set(when(is_applicable, col("booking_month"))),
    }
    updates_state = col("alters_facts") | ~modified_at.eqNullSafe(
        col("state.version_at")
    )
    return with_group_totals(
        classify_versions(versions, crowded=crowded), BOOKING_KEY, aggregates, crowded
    ).withColumns(
        {
            "is_change": (modified_at == col("last_saved_at")) & updates_state,
            "is_live": is_live,
            "months": array_union(
                "months", array_compact(array("state.booking_month"))
            ),
            "data_hash": when(is_live, col("data_hash")),
            "created_on": when(is_live, coalesce("created_on", "state.created_on")),
            "updated_on": when(is_live, coalesce("updated_on", "state.updated_on")),
        }
    )


def plan_batch(
    feeds: Sequence[DataFrame],
    state: DataFrame,
    compute_changes: Callable[[DataFrame, bool], DataFrame] = net_changes,
    tables: Sequence[Table] = MERGED_TABLES,
) -> MergePlan:
    """Assemble a batch's versions, join them to ``state``, and checkpoint the result of ``compute_changes``.

    For bookings that are not crowded (skewed), this takes one shuffle of the feeds and one pass. The changes
    include ``FACT_INPUTS`` only if the target ``tables`` include a fact table.
    """
    ensure_checkpoint_dir(state.sparkSession)
    outcome_columns = [*VERSION_KEY, "outcome", "booking_month", "stored_month"]
    fact_inputs = FACT_INPUTS if COUNTRY_FACTS in tables or TAG_FACTS in tables else []
    change = struct(
        col("last_saved_at").alias("modified_at"), *CHANGE_COLUMNS, *fact_inputs
    )
    change = when(col("is_change") & col("tenant_id").isNotNull(), change).alias(
        "change"
    )
    plans, sizes = [], estimate_booking_sizes(feeds)
    for crowded, subset in split_by_crowding(feeds, sizes).items():
        # Checkpointing makes the join reshuffle the state, which lets adaptive execution split a skewed booking.
        versions = with_state(
            assemble_versions(*subset, crowded, sizes.tasks),
            state.checkpoint() if crowded else state,
        )
        reject_columns = [] if crowded else [version_rejects().alias("rejects")]
        planned = (
            compute_changes(versions, crowded)
            .select(*outcome_columns, change, *reject_columns)
            .checkpoint()
        )
        changes = planned.filter(col("change").isNotNull()).select(
            *BOOKING_KEY, "change.*"
        )
        plans.append(
            (
                planned.select(*outcome_columns),
                changes,
                find_rejects(*subset, None if crowded else planned),
            )
        )
    return MergePlan(*(reduce(DataFrame.unionByName, dfs) for dfs in zip(*plans)))


def plan_merge(
    store: str,
    headers: DataFrame,
    countries: DataFrame,
    tags: DataFrame,
    use_stored_state: bool = True,
    tables: Sequence[Table] = MERGED_TABLES,
) -> tuple[DataFrame, DataFrame]:
    """Classify a batch against the stored state, or against an empty state if ``use_stored_state`` is false.

    Returns the outcome of each version, and the *changes*: one row per booking whose state needs updating,
    with its new state, its latest version and the ``months`` that may contain its rows. Both are
    checkpointed, because recomputing them after the state is written would detect no changes.

    If ``tables`` has no fact table, the changes omit the fact inputs and can only be applied to the state.
    """
    state = stored_state(store, headers if use_stored_state else headers.limit(0))
    plan = plan_batch([headers, countries, tags], state, tables=tables)
    return plan.outcomes, plan.changes


def replayed_changes(versions: DataFrame, crowded: bool) -> DataFrame:
    """Like ``net_changes``, but recompute a booking from scratch if its state came from one of these versions."""
    modified_at = col("modified_at")
    state = col("state")
    stored = col("stored_state")
    is_reopened = col("is_reopened")
    is_live = col("is_live")
    versions = with_group_totals(
        versions,
        BOOKING_KEY,
        {"reopenings": count_if(modified_at == state.version_at)},
        crowded,
    )
    versions = versions.withColumn("is_reopened", col("reopenings") > 0).withColumns(
        {"stored_state": when(is_reopened, state), "state": when(~is_reopened, state)}
    )

    # A booking may have been created, and even last updated, before the first of these versions.
    predates_batch = stored.created_on < col("first_saved_at")
    timestamps = {
        name: when(
            predates_batch & (col(name) == col("first_saved_at")), stored[name]
        ).otherwise(col(name))
        for name in ("created_on", "updated_on")
    }
    hash_differs = ~col("data_hash").eqNullSafe(stored.data_hash)
    timestamps["updated_on"] = when(hash_differs, col("updated_on")).otherwise(
        timestamps["updated_on"]
    )
    affected_months = array_compact(
        array(when(is_live, col("booking_month")), stored.booking_month)
    )
    new_times = struct(
        col("last_saved_at").alias("version_at"), "created_on", "updated_on"
    )
    old_times = struct(stored.version_at, stored.created_on, stored.updated_on)
    # If all of a booking's versions are now invalid, emit the delete on the previously stored version.
    is_change = (modified_at == coalesce("last_saved_at", stored.version_at)) & (
        hash_differs | (new_times != old_times)
    )
    overrides = {
        "months": array_distinct(affected_months),
        "alters_facts": hash_differs,
        "is_change": is_change,
    }
    return (
        net_changes(versions, crowded)
        .withColumns(timestamps)
        .withColumns(
            {
                name: when(is_reopened, value).otherwise(col(name))
                for name, value in overrides.items()
            }
        )
    )


def plan_replay(
    store: str, headers: DataFrame, countries: DataFrame, tags: DataFrame
) -> MergePlan:
    """Plan a replay of all rows received so far for a set of bookings, including rows that were already merged.

    A late-arriving row can alter a stored version: it may add a country, supersede the header, or invalidate the
    version so that an earlier one applies again. A booking whose state came from one of these versions is
    therefore recomputed, and updated only if the result differs. A booking whose state came from another source
    is merged as usual.
    """
    return plan_batch(
        [headers, countries, tags], stored_state(store, headers), replayed_changes
    )


def affects_table(table: Table) -> Column:
    """Return a predicate for changes that alter their booking's rows in the given merged table."""
    return (
        col("alters_facts") | col("is_live")
        if table == BOOKING_STATE
        else col("alters_facts")
    )


def build_replacement_rows(changes: DataFrame, table: Table) -> DataFrame:
    """Build the changed bookings' new rows for the given merged table."""
    live_changes = changes.filter(col("is_live"))
    if table == BOOKING_STATE:
        return live_changes.withColumnRenamed("modified_at", "version_at").select(
            *table.columns
        )
    child_column = "countries" if table == COUNTRY_FACTS else "tags"
    return live_changes.select(
        *BOOKING_KEY, *fact_attributes(), inline(child_column)
    ).select(*table.columns)


def record_cancellations(
    store: str, changes: DataFrame, tenants: Collection[str]
) -> None:
    """Append tombstones for cancelled bookings. They take effect only once the booking is removed from the state."""
    cancellations = changes.filter(~col("is_live")).withColumnRenamed(
        "modified_at", "version_at"
    )
    partitions = {(tenant,) for tenant in tenants}
    append_rows(
        cancellations.filter(col("version_at").isNotNull()),
        store,
        CANCELLED_BOOKINGS,
        partitions,
    )


def load_new_tenants(
    store: str,
    changes: DataFrame,
    tables: Sequence[Table],
    partition_stats: Sequence[Row],
) -> None:
    """Write changes for tenants with no data in ``tables`` yet. ``partition_stats`` has the change counts per table."""
    spark = changes.sparkSession
    if num_bookings := max(
        sum(row[table.name] for row in partition_stats) for table in tables
    ):
        num_tasks = min(
            max(
                math.ceil(num_bookings / TASK_BOOKINGS),
                spark.sparkContext.defaultParallelism,
            ),
            len(partition_stats),
        )
        insert_new_tenants_staged(
            spark,
            store,
            {
                table: build_replacement_rows(
                    changes.filter(affects_table(table)), table
                )
                for table in tables
            },
            num_tasks,
        )


def apply_changes(
    store: str,
    changes: DataFrame,
    tables: Sequence[Table] = MERGED_TABLES,
    keep_state: bool = True,
) -> None:
    """Rewrite the partitions of ``tables`` that contain, or will contain, a changed booking.

    Insert, replace, move and delete are all the same operation: drop every row of the changed bookings
    and add their new rows. One booking thus rewrites one key range of the state and one of its month in each fact
    table, or of two months if it moves. No other partition is read. The operation is idempotent.
    If ``keep_state`` is false, the changed bookings replace the entire state, and all months are scanned for them.
    """
    spark = changes.sparkSession
    # Collects one row per affected partition, which is no larger than Spark's own partition listing.
    partition_stats = (
        changes.withColumn("booking_month", explode_outer("months"))
        .groupBy("tenant_id", "booking_month", key_range().alias("key_range"))
        .agg(
            count_if(~col("is_live")).alias("cancelled"),
            array(F.min("enquiry_no"), F.max("enquiry_no")).alias("ends"),
            *[count_if(affects_table(table)).alias(table.name) for table in tables],
        )
        .collect()
    )
    if not partition_stats:
        return
    tenants = {row.tenant_id for row in partition_stats}
    recover_interrupted_writes(spark, store, tenants)
    if BOOKING_STATE in tables and (
        cancellation_tenants := {
            row.tenant_id for row in partition_stats if row.cancelled
        }
    ):
        record_cancellations(store, changes, cancellation_tenants)
    if keep_state and all(
        tenants.isdisjoint(list_tenant_paths(spark, store, table)) for table in tables
    ):
        load_new_tenants(store, changes, tables, partition_stats)
        return

    key_bounds = defaultdict(list)
    for row in partition_stats:
        key_bounds[row.tenant_id, row.key_range] += row.ends
    bitmap_words = sum(
        max_bitmap_words(min(bounds), max(bounds)) for bounds in key_bounds.values()
    )

    def plan_replacement(table: Table) -> tuple[DataFrame, Collection[Partition]]:
        changed = changes.filter(affects_table(table))
        if table == BOOKING_STATE and not keep_state:
            return build_replacement_rows(changed, table), list_partitions(
                spark, store, table
            )
        affected = Counter()
        for row in partition_stats:
            affected[row.tenant_id, *(row[level] for level in table.levels)] += row[
                table.name
            ]
        key_bitmap = build_bitmap(changed, *BOOKING_KEY)
        affected = +affected
        if min(affected.total(), bitmap_words) <= BROADCAST_ROW_LIMIT:
            key_bitmap = broadcast(key_bitmap)
        if not keep_state:
            # Without a state, moved or cancelled bookings can only be located by scanning the facts.
            matched = table.with_levels(
                read_table(spark, store, table).join(
                    key_bitmap, bitmap_join_condition(*BOOKING_KEY), "left_semi"
                )
            )
            affected.update(
                map(
                    tuple,
                    matched.select("tenant_id", *table.levels).distinct().collect(),
                )
            )
        unchanged = read_partitions(spark, store, table, affected).join(
            key_bitmap, bitmap_join_condition(*BOOKING_KEY), "left_anti"
        )
        return unchanged.unionByName(build_replacement_rows(changed, table)), affected

    replacements = dict(zip(tables, run_concurrently(spark, plan_replacement, tables)))
    if any(affected for _, affected in replacements.values()) or not keep_state:
        replace_partitions_staged(spark, store, replacements)


def read_existing_rejects(
    store: str, rejects: DataFrame, table: Table
) -> tuple[set[Partition], DataFrame]:
    """Return the target partitions of the checkpointed ``rejects``, and the stored rows that they may duplicate."""
    spark = rejects.sparkSession
    oldest_by_tenant = dict(
        rejects.groupBy("tenant_id").agg(F.min(unix_micros("modified_at"))).collect()
    )
    if not oldest_by_tenant:
        return set(), rejects
    recover_interrupted_writes(spark, store, oldest_by_tenant, touching=table)
    # The quarantine is ordered by time, so this lower bound skips nearly all of its rows.
    since = timestamp_micros(
        lit(min(micros or 0 for micros in oldest_by_tenant.values()))
    )
    existing = read_table(spark, store, table, oldest_by_tenant).filter(
        col("modified_at") >= since
    )
    return {(tenant,) for tenant in oldest_by_tenant}, existing


def quarantine(store: str, rejects: DataFrame, table: Table = QUARANTINE) -> None:
    """Append rejected rows to a quarantine table, skipping any that an earlier attempt already wrote."""
    ensure_checkpoint_dir(rejects.sparkSession)
    rejects = rejects.select(*table.columns).checkpoint()
    partitions, existing = read_existing_rejects(store, rejects, table)
    if partitions:
        append_rows(
            rejects.join(existing, REJECT_KEY, "left_anti"), store, table, partitions
        )


def remove_superseded_rejects(store: str, superseded: DataFrame) -> None:
    """Delete quarantined rows that later rows have superseded. Only the affected tenants are rewritten."""
    spark = superseded.sparkSession
    superseded = superseded.select(*REJECT_KEY).checkpoint()
    partitions, existing = read_existing_rejects(store, superseded, QUARANTINE)
    affected_tenants = (
        existing.join(superseded, REJECT_KEY, "left_semi")
        .select("tenant_id")
        .distinct()
    )
    if partitions and (
        partitions := [tuple(row) for row in affected_tenants.collect()]
    ):
        remaining = read_partitions(spark, store, QUARANTINE, partitions).join(
            superseded, REJECT_KEY, "left_anti"
        )
        replace_partitions_staged(spark, store, {QUARANTINE: (remaining, partitions)})


def merge_feeds(
    store: str, headers: DataFrame, countries: DataFrame, tags: DataFrame
) -> DataFrame:
    """Validate a batch of complete versions and merge it into a store. Returns each valid version's outcome.

    Merging is idempotent, and batches may arrive in any order: the result is the same as loading all
    versions at once.
    """
    plan = plan_batch([headers, countries, tags], stored_state(store, headers))
    quarantine(store, plan.rejects)
    apply_changes(store, plan.changes)
    return plan.outcomes


@contextmanager
def read_once(feeds: Sequence[DataFrame]) -> Iterator[None]:
    """Cache an incremental extract for the duration of a merge.

    A merge reads its feeds several times. Without caching, each pass would scan their full history for a few rows.
    """
    for feed in feeds:
        feed.persist()
    try:
        yield
    finally:
        for feed in feeds:
            feed.unpersist()


def load_pending(
    spark: SparkSession,
    data_dir: str,
    store: str,
    tenants: Collection[str] | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Run an incremental load: merge rows modified since each tenant's 'fact' watermark, then advance it.

    The new watermark is ``until`` if given, and otherwise the start time of the load.
    Changes saved during the load are therefore reprocessed by the next run, which is safe.
    """
    run_time = until or datetime.now(UTC)
    watermarks = read_stored_watermarks(spark, store, "fact", tenants)
    feeds = read_changes(spark, data_dir, tenants, watermarks, "daily", until)
    with read_once(feeds if watermarks else []):
        outcomes = merge_feeds(store, *feeds)
        record_load(store, "fact", feeds[0], run_time)
    return outcomes


def initial_fact_load(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the feeds in full, ignoring watermarks, and return the store's control totals per month."""
    started_at = datetime.now(UTC)
    store = store or new_output_dir(spark, "store")
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")

    merge_feeds(store, headers, countries, tags)
    record_load(store, "fact", headers, started_at)
    return compute_store_totals(spark, store, ["tenant_id", "booking_month"]).drop(
        "state_month", "data_hash"
    )


def raw_feed_load(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load one extract of untyped result rows, and return input counts and resulting store totals per tenant.

    Rows that fail to parse go to the raw quarantine and are excluded, so a bad value is never mistaken for a
    null or a cancellation. A booking's remaining rows form one version, timestamped with the extract's
    file modification time, so reloading the same extract is idempotent.
    """
    store = store or new_output_dir(spark, "store")
    ensure_checkpoint_dir(spark)
    raw = spark.read.schema(RAW_FEED_ROWS).parquet(f"{data_dir}/raw_feed_rows.parquet")
    extracted_at = (
        raw.agg(F.max("_metadata.file_modification_time")).first()[0] or datetime.now()
    ).astimezone(UTC)

    typed = (
        conform_raw_rows(raw).withColumn("modified_at", lit(extracted_at)).checkpoint()
    )
    quarantine(store, typed.filter(col("reason").isNotNull()), RAW_QUARANTINE)
    parsed = typed.filter(col("reason").isNull()).withColumn(
        "children_only", lit(False)
    )
    feeds = [
        parsed.filter(col("feed") == feed).select(*schema.fieldNames())
        for feed, schema in FEEDS.items()
    ]
    merge_feeds(store, *feeds)
    record_load(store, "fact", feeds[0], extracted_at)

    rejected = read_table(spark, store, QUARANTINE).filter(
        col("modified_at") == extracted_at
    )
    return (
        typed.groupBy("tenant_id")
        .agg(count("*").alias("rows_in"), count("reason").alias("unreadable_rows"))
        .join(
            rejected.groupBy("tenant_id").agg(count("*").alias("rejected_rows")),
            "tenant_id",
            "left",
        )
        .join(
            compute_store_totals(spark, store, ["tenant_id"]).drop(
                "state_month", "data_hash"
            ),
            "tenant_id",
            "left",
        )
        .fillna(0)
    )


def compute_store_totals(spark: SparkSession, store: str, keys: list[str]) -> DataFrame:
    """Aggregate the three merged tables by ``keys``: live booking count, fact row counts and country fact sums.

    When grouping by booking, ``state_month`` and ``data_hash`` come from the booking's state row, if it is live.
    """
    state = read_table(spark, store, BOOKING_STATE)
    countries = read_table(spark, store, COUNTRY_FACTS)
    tags = read_table(spark, store, TAG_FACTS)
    country_rows = countries.select(
        *keys, lit(1).alias("country"), "booking_value", "no_of_pax"
    )
    return (
        state.select(*keys, col("booking_month").alias("state_month"), "data_hash")
        .unionByName(country_rows, allowMissingColumns=True)
        .unionByName(tags.select(*keys, lit(1).alias("tag")), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.max("state_month").alias("state_month"),
            F.max("data_hash").alias("data_hash"),
            count("state_month").alias("bookings"),
            count("country").alias("country_rows"),
            count("tag").alias("tag_rows"),
            zeroifnull(F.sum("booking_value")).alias("booking_value"),
            zeroifnull(F.sum("no_of_pax")).alias("no_of_pax"),
        )
    )


def locate_bookings(spark: SparkSession, store: str) -> DataFrame:
    """Return each live booking's fact locations (table and month directory), data hash and timestamps.

    ``created_on`` is when it was inserted or last reinstated. ``updated_on`` is when its data last changed.
    """
    return read_table(spark, store, BOOKING_STATE).select(
        "tenant_id",
        "enquiry_no",
        concat(lit(f"{COUNTRY_FACTS.name}/BookingMonth="), "booking_month").alias(
            "parquet_file"
        ),
        concat(lit(f"{TAG_FACTS.name}/BookingMonth="), "booking_month").alias(
            "tags_file"
        ),
        "data_hash",
        "created_on",
        "updated_on",
    )


def audit_store(spark: SparkSession, store: str) -> DataFrame:
    """Find bookings whose country facts are inconsistent with the booking state.

    Reconciliation only compares hashes, so it cannot detect facts without a state row
    ('no_state'), a state row without facts ('no_facts') or facts in another month ('wrong_month').
    """
    facts = read_table(spark, store, COUNTRY_FACTS)
    state = read_table(spark, store, BOOKING_STATE)

    fact_months = facts.groupBy(*BOOKING_KEY).agg(
        F.min("booking_month").alias("first_month"),
        F.max("booking_month").alias("last_month"),
        count("*").alias("fact_rows"),
    )
    state_months = state.select(*BOOKING_KEY, col("booking_month").alias("state_month"))
    # If the rows span several months, report one that differs from the state.
    fact_month = coalesce(nullif("first_month", "state_month"), "last_month")
    finding = (
        when(col("state_month").isNull(), "no_state")
        .when(col("fact_rows").isNull(), "no_facts")
        .when(fact_month != col("state_month"), "wrong_month")
    )
    return (
        state_months.join(fact_months, BOOKING_KEY, "full")
        .select(
            "tenant_id",
            "enquiry_no",
            finding.alias("finding"),
            "state_month",
            fact_month.alias("fact_month"),
            zeroifnull("fact_rows").alias("fact_rows"),
        )
        .filter(col("finding").isNotNull())
    )


def rebuild_month(
    spark: SparkSession, data_dir: str, store: str, booking_month: str
) -> None:
    """Repair one booking month (yyyy-MM) of the country facts by overwriting it for every tenant.

    No other month is read or written, and the state is left unchanged.
    """
    ensure_checkpoint_dir(spark)
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )

    # Only bookings with at least one version in this month need to be resolved.
    first_day = lit(date.fromisoformat(f"{booking_month}-01"))
    is_in_month = col("booking_date").between(first_day, last_day(first_day))
    booking_keys = (
        headers.filter(is_in_month).select(*BOOKING_KEY).distinct().checkpoint()
    )
    if booking_keys.count() <= BROADCAST_ROW_LIMIT:
        booking_keys = broadcast(booking_keys)
    headers = headers.join(booking_keys, BOOKING_KEY, "left_semi")
    countries = countries.join(booking_keys, BOOKING_KEY, "left_semi")
    facts = build_facts(headers, countries, COUNTRY_COLUMNS).filter(
        col("booking_month") == booking_month
    )

    recover_interrupted_writes(spark, store)
    existing_partitions = list_partitions(
        spark, store, COUNTRY_FACTS, periods=[booking_month]
    )
    replace_partitions_staged(
        spark, store, {COUNTRY_FACTS: (facts, existing_partitions)}
    )


def current_changes(versions: DataFrame, crowded: bool) -> DataFrame:
    """Like ``net_changes``, but treat each booking's current version as new. Other versions get a null outcome."""
    modified_at = col("modified_at")
    versions = with_group_totals(
        versions,
        BOOKING_KEY,
        {"current_at": F.max(when(is_applicable_header(), modified_at))},
        crowded,
    )
    null_fields = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in versions.schema["state"].dataType
    ]
    initial_state = struct(*null_fields).withField("version_at", col("current_at"))
    is_current = modified_at == col("current_at")
    return net_changes(
        versions.withColumn("state", initial_state), crowded
    ).withColumns(
        {"is_change": is_current, "outcome": when(is_current, col("outcome"))}
    )


def plan_current_versions(store: str, feeds: Sequence[DataFrame]) -> MergePlan:
    """Build a plan that treats every booking's current version as new and includes rejects from all versions."""
    plan = plan_batch(feeds, stored_state(store, feeds[0].limit(0)), current_changes)
    return plan._replace(outcomes=plan.outcomes.dropna(subset="outcome"))


def plan_reload(
    store: str, headers: DataFrame, countries: DataFrame, tags: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Plan a merge of every booking's current version as if it were new. Returns the outcomes and changes."""
    plan = plan_current_versions(store, [headers, countries, tags])
    return plan.outcomes, plan.changes


def reload_bookings(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Re-merge every booking's current version, replacing the booking state last. Returns the outcomes.

    Use this when the feed schemas change, which invalidates all stored hashes, or when the state has been
    lost. The facts stay readable throughout. No duplicates are created, because every booking's existing rows
    are replaced.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")
    outcomes, changes = plan_reload(store, headers, countries, tags)

    recover_interrupted_writes(spark, store)
    apply_changes(
        store, changes.withColumn("alters_facts", lit(True)), keep_state=False
    )
    return outcomes


def replace_tenants(
    store: str, tenants: Collection[str], feeds: Sequence[DataFrame]
) -> DataFrame:
    """Rebuild the given tenants' facts and state from their full ``feeds``. Returns the outcomes.

    Their existing facts and state are never read, so this also repairs corrupt files.
    """
    spark = feeds[0].sparkSession
    outcomes, changes, rejects = plan_current_versions(store, feeds)
    quarantine(store, rejects)

    recover_interrupted_writes(spark, store, tenants)
    record_cancellations(store, changes, tenants)
    existing_partitions = {
        table: list_partitions(spark, store, table, tenants) for table in MERGED_TABLES
    }
    replace_partitions_staged(
        spark,
        store,
        {
            table: (build_replacement_rows(changes, table), existing_partitions[table])
            for table in MERGED_TABLES
        },
    )
    return outcomes
