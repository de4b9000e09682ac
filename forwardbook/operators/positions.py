"""Compute the forward position (bookings that have not yet departed) for one or more dates.

There are two approaches. ``get_open_facts`` explodes each fact into one row per date on which it is open,
which suits a small number of dates. A fact can stay open for up to two years, so for a date range
``build_position_spans`` computes running totals over entry and exit events instead.

Positions for past dates are normally rebuilt from current facts, so they reflect later amendments and
cancellations. ``snapshot_restatement`` measures the resulting difference.
"""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_format,
    date_sub,
    explode,
    first,
    greatest,
    inline,
    lead,
    least,
    lit,
    month,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from forwardbook.functions.rules import (
    HORIZON_MONTHS,
    PRIOR_YEARS,
    REPORT_DATE,
    same_day_across_years,
    is_open,
    relative_month,
    years_before,
)
from forwardbook.operators.bookings import (
    build_facts,
    deduplicate_child_rows,
    get_live_bookings,
    get_live_bookings_as_of,
)
from forwardbook.schemas import (
    BOOKING_KEY,
    COUNTRY_COLUMNS,
    COUNTRY_FEED,
    HEADER_FEED,
    MONEY_TOTAL,
    TAG_FEED,
    VERSION_KEY,
)


def is_open_on_any_date(dates: list[date]) -> Column:
    """Return a predicate that is true when a booking or fact is open on any of the given dates."""
    return reduce(or_, [is_open(lit(day)) for day in dates])


def get_open_facts(facts: DataFrame, dates: list[date]) -> DataFrame:
    """Return one row per fact and ``snapshot_date`` on which it is open, with its relative departure month ``rdm``."""
    # The first filter is logically redundant, but enables predicate pushdown below joins and into the scan.
    return (
        facts.filter(is_open_on_any_date(dates))
        .withColumn("snapshot_date", explode(lit(dates)))
        .filter(is_open(col("snapshot_date")))
        .withColumn("rdm", relative_month(col("departure_date"), col("snapshot_date")))
    )


def build_position_events(
    facts: DataFrame,
    dimensions: list[str],
    first_day: date | Column,
    last_day: date | Column,
) -> DataFrame:
    """Compute the position's ``rows``, ``value`` and ``pax`` deltas for each ``from_date``.

    Each fact open within the date range emits one entry event and one exit event. Events are pre-aggregated per
    tenant, ``dimensions``, ``departure_month`` and day before the shuffle.
    """
    departure_month = trunc("departure_date", "month")
    entry_date = greatest(
        "booking_date", add_months(departure_month, 1 - HORIZON_MONTHS), lit(first_day)
    )
    exit_date = date_add(least("departure_date", lit(last_day)), 1)
    value = zeroifnull("booking_value")
    pax = zeroifnull("no_of_pax")
    events = array(
        struct(
            entry_date.alias("from_date"),
            lit(1).alias("rows"),
            value.alias("value"),
            pax.alias("pax"),
        ),
        struct(
            exit_date.alias("from_date"),
            lit(-1).alias("rows"),
            (-value).alias("value"),
            (-pax).alias("pax"),
        ),
    )
    return (
        facts.filter(
            (col("booking_date") <= last_day)
            & (col("departure_date") >= first_day)
            & (entry_date < exit_date)
        )
        .select(
            "tenant_id",
            *dimensions,
            departure_month.alias("departure_month"),
            inline(events),
        )
        .groupBy("tenant_id", *dimensions, "departure_month", "from_date")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("value").alias("value"),
            F.sum("pax").alias("pax"),
        )
    )


def build_position_spans(events: DataFrame) -> DataFrame:
    """Accumulate the output of ``build_position_events`` into date spans over which the position is constant.

    Returns one row per tenant, dimensions, ``departure_month`` (as its first day) and span from ``from_date`` to
    ``to_date``, with the span's ``open_rows``, ``booking_value`` and ``no_of_pax``. Each window partition holds
    at most two years of daily rows, regardless of the number of bookings.
    """
    partition_cols = events.drop("from_date", "rows", "value", "pax").columns
    date_window = Window.partitionBy(*partition_cols).orderBy("from_date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return events.select(
        *partition_cols,
        "from_date",
        date_sub(lead("from_date").over(date_window), 1).alias("to_date"),
        F.sum("rows").over(cumulative_window).alias("open_rows"),
        F.sum("value").over(cumulative_window).cast(MONEY_TOTAL).alias("booking_value"),
        F.sum("pax").over(cumulative_window).alias("no_of_pax"),
    ).filter(col("open_rows") > 0)


def compute_version_totals(countries: DataFrame) -> DataFrame:
    """Sum booking value and passengers over the deduplicated country rows of each version that has any."""
    return (
        deduplicate_child_rows(countries, COUNTRY_COLUMNS)
        .groupBy(*VERSION_KEY)
        .agg(
            F.sum(zeroifnull("booking_value")).alias("booking_value"),
            F.sum(zeroifnull("no_of_pax")).alias("no_of_pax"),
        )
    )


def open_bookings(
    spark: SparkSession, data_dir: str, snapshot_date: date = REPORT_DATE
) -> DataFrame:
    """Drill down from a snapshot to the booking and country rows that make up the position on that date."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    return get_open_facts(
        build_facts(headers, countries, COUNTRY_COLUMNS), [snapshot_date]
    ).select(
        "tenant_id",
        "enquiry_no",
        "country_code",
        "rdm",
        "booking_date",
        "departure_date",
        "tour_type",
        "tour_generic_code",
        "booking_value",
        "no_of_pax",
    )


def open_book_history(
    spark: SparkSession,
    data_dir: str,
    last_day: date = REPORT_DATE,
    years: int = PRIOR_YEARS,
) -> DataFrame:
    """Return the daily position over the last ``years`` years, per tenant and relative departure month."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )

    # With one row per booking, the running count of open rows is the count of distinct bookings.
    bookings = (
        get_live_bookings(headers)
        .drop("booking_value", "no_of_pax")
        .join(compute_version_totals(countries), VERSION_KEY)
    )
    return (
        build_position_spans(
            build_position_events(bookings, [], years_before(last_day, years), last_day)
        )
        .withColumn("snapshot_date", explode(sequence("from_date", "to_date")))
        .select(
            "tenant_id",
            "snapshot_date",
            relative_month(col("departure_month"), col("snapshot_date")).alias("rdm"),
            col("open_rows").alias("bookings"),
            "booking_value",
            "no_of_pax",
        )
    )


def snapshot_restatement(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    prior_years: int = PRIOR_YEARS,
) -> DataFrame:
    """Compare prior years' snapshots rebuilt from current facts with their point-in-time values."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    dates = same_day_across_years(run_date, prior_years)[1:]

    as_of_bookings = (
        get_live_bookings_as_of(headers, dates)
        .filter(is_open(col("snapshot_date")))
        .withColumn("rdm", relative_month(col("departure_date"), col("snapshot_date")))
        .select(*VERSION_KEY, "snapshot_date", "rdm", lit(True).alias("is_known"))
    )
    rebuilt_bookings = get_open_facts(get_live_bookings(headers), dates).select(
        *VERSION_KEY, "snapshot_date", "rdm", lit(False).alias("is_known")
    )
    is_known = col("is_known")
    value = col("booking_value")
    known_value = zeroifnull(F.sum(when(is_known, value))).cast(MONEY_TOTAL)
    rebuilt_value = zeroifnull(F.sum(when(~is_known, value))).cast(MONEY_TOTAL)
    return (
        as_of_bookings.unionByName(rebuilt_bookings)
        .join(compute_version_totals(countries), VERSION_KEY)
        .groupBy("tenant_id", "snapshot_date", "rdm")
        .agg(
            known_value.alias("known_value"),
            rebuilt_value.alias("rebuilt_value"),
            (rebuilt_value - known_value).cast(MONEY_TOTAL).alias("restated_by"),
            count_if(is_known).alias("known_bookings"),
            count_if(~is_known).alias("rebuilt_bookings"),
        )
    )


def position_movement(
    spark: SparkSession, data_dir: str, closing_date: date = REPORT_DATE, days: int = 30
) -> DataFrame:
    """Break down the change in position over the last ``days`` days, using point-in-time opening and closing values.

    A booking that is open at closing was 'added', 'amended' in value or is 'unchanged'. One that was
    only open at opening has been 'cancelled', has 'departed', or was 'deferred' out of the position.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    opening_date = closing_date - timedelta(days=days)

    is_closing_date = col("snapshot_date") == closing_date
    value_if_open = when(is_open(col("snapshot_date")), zeroifnull("booking_value"))
    bookings = (
        get_live_bookings_as_of(headers, [opening_date, closing_date])
        .select(*VERSION_KEY, "snapshot_date", "booking_date", "departure_date")
        .join(compute_version_totals(countries), VERSION_KEY, "left")
        .groupBy(*BOOKING_KEY)
        .agg(
            F.max(when(col("snapshot_date") == opening_date, value_if_open)).alias(
                "opening"
            ),
            F.max(when(is_closing_date, value_if_open)).alias("closing"),
            F.max(when(is_closing_date, col("departure_date"))).alias(
                "departure_at_closing"
            ),
        )
        .filter(col("opening").isNotNull() | col("closing").isNotNull())
    )
    movement = (
        when(col("opening").isNull(), "added")
        .when(col("opening") == col("closing"), "unchanged")
        .when(col("closing").isNotNull(), "amended")
        .when(col("departure_at_closing").isNull(), "cancelled")
        .when(col("departure_at_closing") < closing_date, "departed")
        .otherwise("deferred")
    )
    return (
        bookings.groupBy("tenant_id", movement.alias("movement"))
        .agg(
            count("*").alias("bookings"),
            zeroifnull(F.sum("opening")).cast(MONEY_TOTAL).alias("opening_value"),
            zeroifnull(F.sum("closing")).cast(MONEY_TOTAL).alias("closing_value"),
        )
        .withColumn(
            "net_change",
            (col("closing_value") - col("opening_value")).cast(MONEY_TOTAL),
        )
    )


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each departure month's booking curve with that of the same month a year earlier.

    ``booked_value`` is the cumulative value booked at least ``months_out`` months ahead, where 1 is the departure
    month itself. The row for 1 therefore holds the month's total, and ``booked_pct`` is relative to that total.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )

    lead_months = relative_month(col("departure_date"), col("booking_date"))
    totals_by_lead = (
        build_facts(headers, countries, COUNTRY_COLUMNS)
        .groupBy(
            "tenant_id",
            trunc("departure_date", "month").alias("month"),
            least(greatest(lead_months, lit(1)), lit(HORIZON_MONTHS)).alias("lead"),
        )
        .agg(F.sum("booking_value").alias("booking_value"))
    )
    value_at_cutoff = when(col("lead") >= col("months_out"), col("booking_value"))
    curves = (
        totals_by_lead.withColumn(
            "months_out", explode(sequence(lit(1), lit(HORIZON_MONTHS)))
        )
        .groupBy("tenant_id", "month", "months_out")
        .agg(zeroifnull(F.sum(value_at_cutoff)).cast(MONEY_TOTAL).alias("booked_value"))
    )
    month_total = first("booked_value").over(
        Window.partitionBy("tenant_id", "month").orderBy("months_out")
    )
    prior_year_window = (
        Window.partitionBy("tenant_id", "months_out", month("month"))
        .orderBy(year("month"))
        .rangeBetween(-1, -1)
    )
    return curves.select(
        "tenant_id",
        date_format("month", "yyyy-MM").alias("departure_month"),
        "months_out",
        "booked_value",
        (
            try_divide(col("booked_value").cast("double"), month_total.cast("double"))
            * 100
        ).alias("booked_pct"),
        zeroifnull(F.max("booked_value").over(prior_year_window)).alias(
            "prior_booked_value"
        ),
    )


def tag_overlap(
    spark: SparkSession, data_dir: str, snapshot_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the position shared by each pair of tags, which summing their totals would double-count.

    Bookings are aggregated per distinct tag set before the sets are exploded, so the number of
    pairs scales with the tenant's tag cardinality rather than its booking count.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")

    version_tags = tags.groupBy(*VERSION_KEY).agg(
        sort_array(collect_set("tag_name")).alias("tags")
    )
    tag_sets = (
        get_live_bookings(headers)
        .filter(is_open(lit(snapshot_date)))
        .select(*VERSION_KEY)
        .join(compute_version_totals(countries), VERSION_KEY)
        .join(version_tags, VERSION_KEY)
        .groupBy("tenant_id", "tags")
        .agg(
            count("*").alias("bookings"), F.sum("booking_value").alias("booking_value")
        )
    )
    # Include self-pairs to get each tag's own booking count.
    tag_pairs = (
        tag_sets.select("*", posexplode("tags").alias("position", "tag_a"))
        .withColumn(
            "tag_b", explode(F.slice("tags", col("position") + 1, size("tags")))
        )
        .groupBy("tenant_id", "tag_a", "tag_b")
        .agg(
            F.sum("bookings").alias("shared_bookings"),
            F.sum("booking_value").cast(MONEY_TOTAL).alias("shared_value"),
        )
    )
    tag_booking_count = F.max(
        when(col("tag_a") == col("tag_b"), col("shared_bookings"))
    )
    union_count = (
        tag_booking_count.over(Window.partitionBy("tenant_id", "tag_a"))
        + tag_booking_count.over(Window.partitionBy("tenant_id", "tag_b"))
        - col("shared_bookings")
    )
    return tag_pairs.withColumn("jaccard", col("shared_bookings") / union_count).filter(
        col("tag_a") != col("tag_b")
    )
