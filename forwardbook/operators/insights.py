"""Header feed analyses that cannot be derived from facts or snapshots.

Facts contain only live bookings, and snapshots only aggregates. Unconverted enquiries, cancellations,
client metrics, distributions and duplicate detection all require the raw headers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from forwardbook.functions.components import find_connected_components
from forwardbook.functions.groups import with_group_aggregates
from forwardbook.functions.rules import (
    PRIOR_YEARS,
    REPORT_DATE,
    same_day_across_years,
    financial_year,
    is_cancellation,
    is_applicable_header,
)
from forwardbook.operators.bookings import get_live_bookings, deduplicate_headers
from forwardbook.operators.positions import get_open_facts, compute_version_totals
from forwardbook.operators.reports import VALUE_COMPARISON, yoy_aggregates
from forwardbook.schemas import BOOKING_KEY, COUNTRY_FEED, HEADER_FEED, VERSION_KEY
from forwardbook.sources.store import ensure_checkpoint_dir

# Distinct counts use 2^14 HyperLogLog buckets, for a standard error of 0.8%.
HLL_BUCKET_BITS = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1_000
# The frequent-items sketch tracks at least this many clients, for an error below 0.04% of all bookings.
TRACKED_CLIENTS = 10_000


def enquiry_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the enquiry, quote and booking funnel per enquiry month, using each enquiry's latest header row."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")

    milestones = struct("enquiry_date", "converted_to_quote_date", "booking_date")
    enquiries = (
        headers.filter(col("enquiry_no") > 0)
        .groupBy(*BOOKING_KEY)
        .agg(max_by(milestones, struct("modified_at", "row_seq")).alias("latest"))
        .select(*BOOKING_KEY, "latest.*")
    )
    live_bookings = get_live_bookings(headers).select(
        *BOOKING_KEY, lit(True).alias("is_live")
    )
    return (
        enquiries.join(live_bookings, BOOKING_KEY, "left")
        .groupBy(
            "tenant_id", date_format("enquiry_date", "yyyy-MM").alias("enquiry_month")
        )
        .agg(
            count("*").alias("enquiries"),
            count("converted_to_quote_date").alias("quoted"),
            count("booking_date").alias("booked"),
            count("is_live").alias("live"),
            (count("booking_date") / count("*") * 100).alias("conversion_pct"),
            avg(datediff("booking_date", "enquiry_date")).alias("mean_days_to_book"),
        )
    )


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate and lost value per financial year and tour type.

    A cancellation carries no value, so attributes come from each booking's latest non-cancellation
    version. A reinstated booking does not count as cancelled.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")

    booked_at = when(~is_cancellation(), col("modified_at"))
    bookings = (
        deduplicate_headers(headers)
        .filter(is_applicable_header())
        .groupBy(*BOOKING_KEY)
        .agg(
            max_by(
                struct("booking_date", "tour_type", "booking_value"), booked_at
            ).alias("booked"),
            max_by(is_cancellation(), "modified_at").alias("is_cancelled"),
        )
        .filter(col("booked").isNotNull())
        .select("tenant_id", "is_cancelled", "booked.*")
    )
    return (
        bookings.groupBy(
            "tenant_id",
            financial_year(col("booking_date")).alias("booking_fy"),
            "tour_type",
        )
        .agg(
            count("*").alias("bookings"),
            count_if("is_cancelled").alias("cancelled"),
            zeroifnull(F.sum(when(col("is_cancelled"), col("booking_value")))).alias(
                "lost_value"
            ),
        )
        .withColumn("cancelled_pct", col("cancelled") / col("bookings") * 100)
    )


def yoy_client_retention(
    spark: SparkSession, data_dir: str, snapshot_date: date = REPORT_DATE
) -> DataFrame:
    """Break down the year-over-year variance by retained, new and lost clients.

    A client is 'retained' if they have an open booking on both dates, 'new' if only on this year's, and 'lost'
    if only on last year's. Bookings without a client are 'unknown'. The segments sum to the total position.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )

    client_totals = (
        get_open_facts(
            get_live_bookings(headers), same_day_across_years(snapshot_date, 1)
        )
        .select(*VERSION_KEY, "client_code", "snapshot_date")
        .join(compute_version_totals(countries), VERSION_KEY)
        .groupBy("client_code", "tenant_id", "snapshot_date")
        .agg(
            F.sum("booking_value").alias("booking_value"),
            F.sum("no_of_pax").alias("no_of_pax"),
        )
    )
    is_current = col("snapshot_date") == snapshot_date
    segment = (
        when(col("client_code").isNull(), "unknown")
        .when(
            count("*").over(Window.partitionBy("client_code", "tenant_id")) == 2,
            "retained",
        )
        .when(is_current, "new")
        .otherwise("lost")
    )
    counts_as_client = col("client_code").isNotNull() & (
        is_current | (col("segment") == "lost")
    )
    return (
        client_totals.withColumn("segment", segment)
        .groupBy("tenant_id", "segment")
        .agg(count_if(counts_as_client).alias("clients"), *yoy_aggregates(is_current))
        .select("tenant_id", "segment", "clients", *VALUE_COMPARISON)
    )


def approx_open_clients(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    prior_years: int = PRIOR_YEARS,
) -> DataFrame:
    """Estimate distinct client and booking counts for the open position, per country and per tenant.

    Distinct counts are not additive across countries, but HyperLogLog sketches are mergeable. One sketch
    is built per country, and tenant-level estimates come from the union of those sketches.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )

    # Hash the client code because the sketch ignores empty strings, which are valid codes.
    client_hash = when(col("client_code").isNotNull(), xxhash64("client_code"))
    sketches = (
        get_open_facts(
            get_live_bookings(headers),
            same_day_across_years(snapshot_date, prior_years),
        )
        .join(countries.select(*VERSION_KEY, "country_code").distinct(), VERSION_KEY)
        .groupBy("tenant_id", "snapshot_date", "country_code")
        .agg(
            hll_sketch_agg(client_hash, HLL_BUCKET_BITS).alias("clients"),
            hll_sketch_agg("enquiry_no", HLL_BUCKET_BITS).alias("bookings"),
        )
    )
    return (
        sketches.withColumn("level", explode(lit(["country", "tenant"])))
        .withColumn(
            "country_code", when(col("level") == "country", col("country_code"))
        )
        .groupBy("tenant_id", "snapshot_date", "level", "country_code")
        .agg(
            hll_sketch_estimate(hll_union_agg("clients")).alias("clients"),
            hll_sketch_estimate(hll_union_agg("bookings")).alias("bookings"),
        )
    )


def approx_booking_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of booking value and lead time in days for live bookings."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")

    group_cols = ["tenant_id", "booking_fy", "tour_type"]
    quantiles = percentile_approx("figure", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        get_live_bookings(headers)
        .withColumns(
            {
                "booking_fy": financial_year(col("booking_date")),
                "booking_value": col("booking_value").cast("double"),
                "lead_days": datediff("departure_date", "booking_date").cast("double"),
            }
        )
        .unpivot(group_cols, ["booking_value", "lead_days"], "metric", "figure")
        .filter(col("figure").isNotNull())
        .groupBy(*group_cols, "metric")
        .agg(
            count("*").alias("n"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
            quantiles[2].alias("p99"),
        )
    )


def approx_top_clients(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Estimate which agencies and clients account for at least ``min_share`` of their tenant's live bookings.

    Each task shuffles one bounded-size sketch per tenant instead of a count per client. The threshold is
    lowered by 25%, far more than the sketch's error, to avoid false negatives near the cutoff.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")

    threshold = 0.75 * min_share
    # Upper bound on the number of clients that can reach the threshold.
    top_k = int(1 / threshold) + 1
    max_tracked = max(TRACKED_CLIENTS, 50 * top_k)
    top_clients = call_function(
        "approx_top_k", col("client_code"), lit(top_k), lit(max_tracked)
    )
    return (
        get_live_bookings(headers)
        .filter(col("client_code").isNotNull())
        .groupBy("tenant_id")
        .agg(top_clients.alias("frequent"), count("*").alias("tenant_bookings"))
        .select(
            "tenant_id",
            inline("frequent").alias("client_code", "bookings"),
            "tenant_bookings",
        )
        .filter(col("bookings") >= col("tenant_bookings") * threshold)
    )


def duplicate_booking_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group live bookings that are likely duplicates, including transitive matches.

    Two bookings for the same client match if they share a tour and departure date, or a booking date
    and value. Each group is identified by its lowest booking number.

    Matching pairs are never materialized. Each booking maps to the lowest booking number for its trip key and
    for its sale key, and connected components are computed over those representatives only.
    """
    ensure_checkpoint_dir(spark)
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")

    # Each booking has two (day, detail) match keys, identified by array position. A null detail never matches.
    price = when(col("booking_value") > 0, col("booking_value").cast("string"))
    trip_key = struct(
        col("departure_date").alias("day"), col("tour_generic_code").alias("detail")
    )
    sale_key = struct(col("booking_date").alias("day"), price.alias("detail"))
    match_keys = (
        get_live_bookings(headers)
        .select(
            *BOOKING_KEY,
            "client_code",
            "booking_value",
            posexplode(array(trip_key, sale_key)).alias("kind", "key"),
        )
        .select(*BOOKING_KEY, "client_code", "booking_value", "kind", "key.*")
        .filter(col("client_code").isNotNull() & col("detail").isNotNull())
        .checkpoint()
    )
    match_cols = ["client_code", "tenant_id", "kind", "day", "detail"]
    matched = (
        with_group_aggregates(
            match_keys, match_cols, "enquiry_no", F.min("enquiry_no").alias("leader")
        )
        .filter(col("leader").isNotNull())
        .groupBy(*BOOKING_KEY, "booking_value")
        .agg(F.max("leader").alias("high"), F.min("leader").alias("low"))
        .checkpoint()
    )

    edges = matched.filter(col("high") != col("low")).select("tenant_id", "high", "low")
    components = find_connected_components(
        edges.toDF("tenant_id", "node", "other"), ["tenant_id"]
    )
    roots = components.select(
        "tenant_id", col("node").alias("low"), col("other").alias("root")
    )
    members = matched.join(roots, ["tenant_id", "low"], "left").withColumn(
        "group_no", coalesce("root", "low")
    )
    group_value = zeroifnull(F.sum("booking_value")).alias("group_value")
    return with_group_aggregates(
        members, ["tenant_id", "group_no"], "enquiry_no", group_value
    ).select("tenant_id", "enquiry_no", "group_no", "group_size", "group_value")
