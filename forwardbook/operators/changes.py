"""Change detection: classify each booking version's effect on the stored data and derive the change history.

A booking's versions are compared, in ``modified_at`` order, with the month and fingerprint stored
at that point:

    A        new: nothing is stored                    B        unchanged: the same fingerprint
    C        amended within its booking month          D        amended and moved to another month
    E        cancelled: the stored booking is deleted  skipped  cancelled, but nothing is stored
    errors   unusable: missing departure date          stale    older than the last applied version

The stored state before a version depends only on the latest earlier version that took effect, so
looking up each version's predecessor is enough and no sequential replay is needed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    last,
    lit,
    max_by,
    row_number,
    struct,
    unhex,
    unix_seconds,
    when,
)

from forwardbook.functions.rules import is_cancellation, is_applicable_header, utc_day
from forwardbook.operators.bookings import transform_versions
from forwardbook.schemas import (
    BOOKING_KEY,
    COUNTRY_FEED,
    HEADER_COLUMNS,
    HEADER_FEED,
    RUN_LOG,
    TAG_FEED,
    VERSION_KEY,
)
from forwardbook.sources.extracts import is_pending, get_watermarks

# Metric name for each outcome in reports and run summaries.
OUTCOME_NAMES = {
    "A": "inserted",
    "B": "unchanged",
    "C": "replaced",
    "D": "moved",
    "E": "deleted",
    "skipped": "skipped",
    "errors": "errors",
}


def with_adjacent_value(
    versions: DataFrame,
    output_col: str,
    input_col: str,
    look_ahead: bool = False,
    crowded: bool = True,
) -> DataFrame:
    """Add ``output_col`` with the booking's previous non-null ``input_col`` value, or the next if ``look_ahead``.

    One window per booking is enough unless the booking is skewed (``crowded``): a faulty source can save it so
    often that it makes up a large part of the feed, all of which a single task would sort. Skewed histories are
    therefore bucketed by minute. Each version first looks for a value within its own bucket. Only the first row of
    each bucket enters a booking-wide window, to fetch the value carried over from the preceding buckets.
    This spreads a burst of saves across tasks and limits that window to about half a million rows per year.
    """
    order = desc("modified_at") if look_ahead else asc("modified_at")
    if not crowded:
        preceding = (
            Window.partitionBy(*BOOKING_KEY)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return versions.withColumn(
            output_col, last(input_col, ignorenulls=True).over(preceding)
        )
    bucket_window = Window.partitionBy(*BOOKING_KEY, "minute").orderBy(order)
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The buckets' first rows have a null ``venue`` and so share a window partition. The rest are partitioned by minute.
    cross_bucket_window = (
        Window.partitionBy(*BOOKING_KEY, "venue")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_in_bucket = last(input_col, ignorenulls=True).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_value = first("opening").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    non_first_value = when(col("venue").isNotNull(), col(input_col))
    return (
        versions.withColumn("minute", floor(unix_seconds("modified_at") / 60))
        .withColumn("venue", when(row_number().over(bucket_window) > 1, col("minute")))
        # A bucket's closing value is the last non-null one after its first row. Most fall back to the first row's.
        .withColumn(
            "closing", last(non_first_value, ignorenulls=True).over(full_bucket_window)
        )
        .withColumn(
            "opening",
            last(coalesce("closing", input_col), ignorenulls=True).over(
                cross_bucket_window
            ),
        )
        .withColumn(output_col, coalesce(prev_in_bucket, opening_value))
        .drop("minute", "venue", "closing", "opening")
    )


def with_state(versions: DataFrame, state: DataFrame) -> DataFrame:
    """Left join each version to its booking's row in the state table, added as the struct ``state``."""
    state_rows = state.select(
        *BOOKING_KEY, struct(*state.drop(*BOOKING_KEY).columns).alias("state")
    )
    return versions.join(state_rows, BOOKING_KEY, "left")


def classify_versions(
    versions: DataFrame, state: DataFrame | None = None, crowded: bool = True
) -> DataFrame:
    """Add ``outcome``, ``booking_month`` and ``stored_month`` to the output of ``assemble_versions``.

    The initial state is empty by default. If ``state`` is given, each booking starts from its row in the state
    table, joined as the struct ``state``. The versions may instead already include that struct. A version older than
    the one recorded in that row is 'stale', which makes a merge independent of batch arrival order.
    """
    # The stored state after a version is applied. A cancellation clears the month and fingerprint.
    new_state = struct(
        col("modified_at").alias("version_at"),
        when(~is_cancellation(), col("booking_month")).alias("booking_month"),
        when(~is_cancellation(), unhex("data_hash")).alias("digest"),
    )
    versions = versions.withColumn(
        "booking_month", date_format("booking_date", "yyyy-MM")
    ).withColumn("effect", when(is_applicable_header(), new_state))
    versions = with_adjacent_value(versions, "stored", "effect", crowded=crowded)
    if state is not None:
        versions = with_state(versions, state)

    is_stale = lit(False)
    if "state" in versions.columns:
        persisted_state = struct(
            "state.version_at",
            when(col("state.is_live"), col("state.booking_month")).alias(
                "booking_month"
            ),
            unhex("state.data_hash").alias("digest"),
        )
        state_is_newer = col("stored").isNull() | (
            col("stored.version_at") < col("state.version_at")
        )
        versions = versions.withColumn(
            "stored", when(state_is_newer, persisted_state).otherwise(col("stored"))
        )
        is_stale = col("modified_at") < col("state.version_at")

    is_not_stored = col("stored.booking_month").isNull()
    outcome = (
        when(is_stale, "stale")
        .when(col("effect").isNull(), "errors")
        .when(
            col("effect.booking_month").isNull(),
            when(is_not_stored, "skipped").otherwise("E"),
        )
        .when(is_not_stored, "A")
        .when(col("effect.digest") == col("stored.digest"), "B")
        .when(col("booking_month") == col("stored.booking_month"), "C")
        .otherwise("D")
    )
    return versions.withColumns(
        {"outcome": outcome, "stored_month": col("stored.booking_month")}
    ).drop("effect", "stored")


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every valid version in the feeds, with the previously stored booking month."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")

    def get_outcomes(versions: DataFrame, crowded: bool) -> DataFrame:
        return classify_versions(versions, crowded=crowded).select(
            "tenant_id",
            "enquiry_no",
            "modified_at",
            "outcome",
            "booking_month",
            "stored_month",
        )

    return transform_versions([headers, countries, tags], get_outcomes)


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions by outcome per tenant and UTC day."""
    return (
        classify_changes(spark, data_dir)
        .groupBy("tenant_id", utc_day(col("modified_at")).alias("change_date"))
        .agg(
            *[
                count_if(col("outcome") == outcome).alias(name)
                for outcome, name in OUTCOME_NAMES.items()
            ]
        )
    )


def booking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of bookings for point-in-time lookups.

    An insert or amendment opens a validity period at ``valid_from``. The next amendment or cancellation
    closes it at ``valid_to`` (exclusive). Rows with a null ``valid_to`` are the live bookings.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")

    def with_next_event(versions: DataFrame, crowded: bool) -> DataFrame:
        events = (
            classify_versions(versions, crowded=crowded)
            .filter(col("outcome").isin("A", "C", "D", "E"))
            .select(
                *VERSION_KEY,
                "outcome",
                *HEADER_COLUMNS,
                struct("modified_at", "outcome").alias("event"),
            )
        )
        return with_adjacent_value(
            events, "next_event", "event", look_ahead=True, crowded=crowded
        )

    return (
        transform_versions([headers, countries, tags], with_next_event)
        .filter(col("outcome") != "E")
        .select(
            "tenant_id",
            "enquiry_no",
            col("modified_at").alias("valid_from"),
            col("next_event.modified_at").alias("valid_to"),
            col("outcome").alias("opened_by"),
            col("next_event.outcome").alias("closed_by"),
            "booking_date",
            "departure_date",
            "booking_value",
            "no_of_pax",
        )
    )


def amendment_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amendments by changed field, per tenant and month.

    Each amendment is compared with the version it replaces, on the header fields and on the sets
    of country codes and tag names. Fields that the facts don't store still force a rewrite, so this
    shows which fields drive a load's rewrites.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")

    # The arrays are sorted and deduplicated, so array equality is equivalent to set equality.
    fields = struct(
        *HEADER_COLUMNS,
        col("countries.country_code").alias("countries"),
        col("tags.tag_name").alias("tags"),
    )

    def with_previous_fields(versions: DataFrame, crowded: bool) -> DataFrame:
        stored_versions = (
            classify_versions(versions.withColumn("new", fields), crowded=crowded)
            .filter(col("outcome").isin("A", "C", "D"))
            .select(*BOOKING_KEY, "modified_at", "outcome", "new")
        )
        return with_adjacent_value(stored_versions, "old", "new", crowded=crowded)

    changed_fields = [
        when(~col("new")[name].eqNullSafe(col("old")[name]), name)
        for name in [*HEADER_COLUMNS, "countries", "tags"]
    ]
    return (
        transform_versions([headers, countries, tags], with_previous_fields)
        .filter(col("outcome") != "A")
        .select(
            *BOOKING_KEY,
            date_format(utc_day(col("modified_at")), "yyyy-MM").alias("change_month"),
            explode(array(*changed_fields)).alias("field_name"),
        )
        .filter(col("field_name").isNotNull())
        .groupBy("tenant_id", "change_month", "field_name")
        .agg(
            count("*").alias("amendments"),
            count_distinct("enquiry_no").alias("bookings"),
        )
    )


def touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge: count pending changes by type per booking month partition and flag those left empty.

    Only each booking's net change since its tenant's 'fact' watermark is counted.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")
    run_log = spark.read.schema(RUN_LOG).parquet(f"{data_dir}/run_log.parquet")

    is_loaded = ~is_pending(get_watermarks(run_log, "fact"))
    state = when(
        ~is_cancellation(),
        struct(date_format("booking_date", "yyyy-MM").alias("month"), "data_hash"),
    )

    def get_before_after_states(versions: DataFrame, crowded: bool) -> DataFrame:
        return (
            versions.filter(is_applicable_header())
            .select(*BOOKING_KEY, "modified_at", state.alias("stored"))
            .groupBy(*BOOKING_KEY)
            .agg(
                max_by("stored", when(is_loaded, col("modified_at"))).alias("before"),
                max_by("stored", "modified_at").alias("after"),
            )
        )

    bookings = transform_versions([headers, countries, tags], get_before_after_states)
    is_moved = col("before.month") != col("after.month")
    old_month_op = when(col("after").isNull(), "deleted").when(is_moved, "moved_out")
    new_month_op = (
        when(col("before").isNull(), "inserted")
        .when(is_moved, "moved_in")
        .when(col("before.data_hash") != col("after.data_hash"), "replaced")
    )
    partition_changes = array(
        struct(
            col("before.month").alias("booking_month"),
            old_month_op.alias("change"),
            lit(0).alias("stays"),
        ),
        struct(
            col("after.month").alias("booking_month"),
            new_month_op.alias("change"),
            lit(1).alias("stays"),
        ),
    )
    change_types = ["inserted", "replaced", "moved_in", "moved_out", "deleted"]
    return (
        bookings.select("tenant_id", inline(partition_changes))
        .filter(col("booking_month").isNotNull())
        .groupBy("tenant_id", "booking_month")
        .agg(
            *[
                count_if(col("change") == change_type).alias(change_type)
                for change_type in change_types
            ],
            F.sum("stays").alias("bookings_after"),
        )
        .filter(greatest(*change_types) > 0)
        .withColumn("emptied", col("bookings_after") == 0)
    )
