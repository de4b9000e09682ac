"""Feed validation: row statuses, the quarantine table, and counts for monitoring.

An invalid row never fails a load. It is either *rejected* and quarantined with a reason, or *dropped*
silently because it is expected: an enquiry that is not a booking yet, a re-fetched header,
or a child row without a valid header.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_format,
    floor,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from forwardbook.functions.groups import with_group_aggregates
from forwardbook.functions.rules import (
    header_reject_reason,
    is_cancellation,
    is_valid_header,
    is_applicable_header,
    utc_day,
)
from forwardbook.functions.screens import KeyScreen
from forwardbook.schemas import COUNTRY_FEED, HEADER_FEED, TAG_FEED, VERSION_KEY
from forwardbook.sources.store import (
    QUARANTINE,
    ensure_checkpoint_dir,
    new_output_dir,
    read_table,
)

# Number of consecutive row_seq values per block. Each block is processed by a single task.
FETCH_BLOCK_SIZE = 100_000


def find_header_rejects(headers: DataFrame) -> DataFrame:
    """Return the headers rejected by row-level checks, which do not depend on other rows of the same version."""
    rejects = headers.withColumns(
        {"feed": lit("header"), "reason": header_reject_reason()}
    )
    return rejects.filter(col("reason") != "unconverted").select(*QUARANTINE.columns)


def version_rejects() -> Column:
    """Build an array column of an assembled version's rejects from its header and its ``repeats`` column."""
    header_reject = struct(
        lit("header").alias("feed"), "row_seq", lit("no_departure").alias("reason")
    )
    duplicates = transform(
        "repeats",
        lambda row: row.withField("reason", concat(lit("duplicate_"), row.feed)),
    )
    return when(is_applicable_header(), duplicates).otherwise(
        array_append(duplicates, header_reject)
    )


def find_rejects(
    headers: DataFrame,
    countries: DataFrame,
    tags: DataFrame,
    assembled_versions: DataFrame | None = None,
) -> DataFrame:
    """Return the feed rows to quarantine, with their feed, key and reject reason.

    Headers are rejected for 'bad_key' or 'negative_value', or for 'no_departure' if they are the latest valid
    row of their version and cannot be loaded. Duplicate countries or tags in a valid version are rejected as
    'duplicate_country' or 'duplicate_tag', whether or not their values match the first row's.

    To avoid another shuffle, a caller that has already assembled the feeds can pass ``assembled_versions``,
    with ``version_rejects`` as its ``rejects`` column.
    """
    invalid_headers = find_header_rejects(headers)
    if assembled_versions is not None:
        return invalid_headers.unionByName(
            assembled_versions.select(*VERSION_KEY, inline("rejects"))
        )
    versions = (
        headers.filter(is_valid_header())
        .groupBy(*VERSION_KEY)
        .agg(
            F.max("row_seq").alias("row_seq"),
            max_by(
                col("departure_date").isNull() & ~is_cancellation(), "row_seq"
            ).alias("failed"),
        )
    )
    missing_departure = versions.filter(col("failed")).select(
        lit("header").alias("feed"),
        "row_seq",
        *VERSION_KEY,
        lit("no_departure").alias("reason"),
    )
    rejects = invalid_headers.unionByName(missing_departure)

    first_seq = F.min("row_seq").alias("first_seq")
    for feed, child_rows, item_column in [
        ("country", countries, "country_code"),
        ("tag", tags, "tag_name"),
    ]:
        # A null code or tag counts as a regular value, so encode it as a null-safe join key.
        item_key = {
            "item": coalesce(item_column, lit("")),
            "is_null": col(item_column).isNull(),
        }
        keyed_rows = child_rows.withColumns(item_key)
        duplicates = (
            with_group_aggregates(
                keyed_rows,
                [*VERSION_KEY, *item_key],
                "row_seq",
                first_seq,
                within=versions.select(*VERSION_KEY),
            )
            .filter(col("row_seq") > col("first_seq"))
            .select(
                lit(feed).alias("feed"),
                "row_seq",
                *VERSION_KEY,
                lit(f"duplicate_{feed}").alias("reason"),
            )
        )
        rejects = rejects.unionByName(duplicates)
    return rejects.select(*QUARANTINE.columns)


def find_superseded_rejects(headers: DataFrame) -> DataFrame:
    """Return the 'no_departure' header rejects that are superseded by a later row of the same version.

    These are the only rejects that later rows can reverse. Row-level failures and duplicates stay rejected.
    Headers of versions with no 'no_departure' row are filtered out during the scan.
    """
    ensure_checkpoint_dir(headers.sparkSession)
    valid_headers = headers.filter(is_valid_header())
    missing_departure = (
        valid_headers.filter(col("departure_date").isNull() & ~is_cancellation())
        .select("row_seq", *VERSION_KEY)
        .checkpoint()
    )
    last_seqs = (
        KeyScreen.of(missing_departure, VERSION_KEY)
        .apply(valid_headers)
        .groupBy(*VERSION_KEY)
        .agg(F.max("row_seq").alias("last_seq"))
    )
    return (
        missing_departure.join(last_seqs, VERSION_KEY)
        .filter(col("row_seq") < col("last_seq"))
        .select(
            lit("header").alias("feed"),
            "row_seq",
            *VERSION_KEY,
            lit("no_departure").alias("reason"),
        )
    )


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a validation status to every header row.

    In order of precedence: a row-level failure ('bad_key', 'unconverted', 'negative_value'), 'superseded' by
    a valid row of the same version that was fetched later, 'cancellation', 'no_departure', or 'ok'.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")

    last_valid_seq = F.max(when(is_valid_header(), col("row_seq"))).alias("last_seq")
    status_if_valid = (
        when(col("row_seq") < col("last_seq"), "superseded")
        .when(is_cancellation(), "cancellation")
        .when(col("departure_date").isNull(), "no_departure")
        .otherwise("ok")
    )
    return with_group_aggregates(
        headers, VERSION_KEY, "row_seq", last_valid_seq
    ).select(
        "row_seq",
        "tenant_id",
        "enquiry_no",
        coalesce(header_reject_reason(), status_if_valid).alias("status"),
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with all feed rejects, partitioned by tenant, and return the stored table."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")

    output_dir = output_dir or new_output_dir(spark, "rejected-rows")
    (
        find_rejects(headers, countries, tags)
        .hint("rebalance", "tenant_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("tenant_id")
        .parquet(f"{output_dir}/{QUARANTINE.name}")
    )
    return read_table(spark, output_dir, QUARANTINE)


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, valid, rejected and dropped rows per tenant and feed.

    Duplicate headers, cancellations and headers without a departure date all pass validation. They are
    filtered out later, by the load.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")

    # Union the feeds and aggregate once by version to determine whether child rows have a valid header.
    header_rows = headers.select(
        *VERSION_KEY, coalesce(header_reject_reason(), lit("valid")).alias("status")
    )
    country_items = countries.groupBy(*VERSION_KEY, "country_code").agg(
        count("*").alias("country_copies")
    )
    tag_items = tags.groupBy(*VERSION_KEY, "tag_name").agg(
        count("*").alias("tag_copies")
    )
    version_counts = (
        header_rows.unionByName(country_items, allowMissingColumns=True)
        .unionByName(tag_items, allowMissingColumns=True)
        .groupBy(*VERSION_KEY)
        .agg(
            count("status").alias("header_rows"),
            count_if(col("status") == "valid").alias("valid_headers"),
            count_if(col("status") == "unconverted").alias("unconverted_headers"),
            F.sum(zeroifnull("country_copies")).alias("country_rows"),
            count("country_copies").alias("country_items"),
            F.sum(zeroifnull("tag_copies")).alias("tag_rows"),
            count("tag_copies").alias("tag_items"),
        )
    )

    is_orphan = col("valid_headers") == 0
    header_counts = struct(
        lit("header").alias("feed"),
        F.sum("header_rows").alias("rows_in"),
        F.sum("valid_headers").alias("rows_valid"),
        F.sum("unconverted_headers").alias("rows_dropped"),
    )
    child_counts = [
        struct(
            lit(feed).alias("feed"),
            F.sum(f"{feed}_rows").alias("rows_in"),
            F.sum(when(is_orphan, 0).otherwise(col(f"{feed}_items"))).alias(
                "rows_valid"
            ),
            F.sum(when(is_orphan, col(f"{feed}_rows")).otherwise(0)).alias(
                "rows_dropped"
            ),
        )
        for feed in ["country", "tag"]
    ]
    return (
        version_counts.groupBy("tenant_id")
        .agg(array(header_counts, *child_counts).alias("feeds"))
        .select("tenant_id", inline("feeds"))
        .withColumn(
            "rows_rejected", col("rows_in") - col("rows_valid") - col("rows_dropped")
        )
        .select(
            "tenant_id",
            "feed",
            "rows_in",
            "rows_valid",
            "rows_rejected",
            "rows_dropped",
        )
    )


def late_arrivals(
    spark: SparkSession, data_dir: str, block_size: int = FETCH_BLOCK_SIZE
) -> DataFrame:
    """Count late-arriving header rows and measure their delay, per tenant and UTC month of ``modified_at``.

    A row's delay is how far its ``modified_at`` lags behind its tenant's running maximum in fetch order. A
    daily extract always misses a row that is over a day late, and a weekly reconciliation misses one that is
    over a week late, so this shows how long the reconciliation lookback window should be.

    The running maximum is computed within blocks of ``row_seq``, then across the per-block maxima, so no
    single task has to sort a tenant's whole feed.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")

    headers_with_block = headers.withColumn("block", floor(col("row_seq") / block_size))
    in_block_window = Window.partitionBy("block", "tenant_id").orderBy("row_seq")
    prior_blocks_window = (
        Window.partitionBy("tenant_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_watermarks = (
        headers_with_block.groupBy("block", "tenant_id")
        .agg(F.max("modified_at").alias("newest"))
        .select(
            "block",
            "tenant_id",
            F.max("newest").over(prior_blocks_window).alias("newest_before_block"),
        )
    )
    high_watermark = greatest("newest_in_block", "newest_before_block")
    delay_hours = (
        unix_micros(high_watermark) - unix_micros("modified_at")
    ) / 3_600_000_000
    return (
        headers_with_block.withColumn(
            "newest_in_block", F.max("modified_at").over(in_block_window)
        )
        .join(block_watermarks, ["block", "tenant_id"])
        .groupBy(
            "tenant_id",
            date_format(utc_day(col("modified_at")), "yyyy-MM").alias("change_month"),
        )
        .agg(
            count("*").alias("rows_in"),
            count_if(delay_hours > 0).alias("late_rows"),
            count_if(delay_hours > 24).alias("over_a_day"),
            count_if(delay_hours > 7 * 24).alias("over_a_week"),
            F.max(delay_hours).alias("longest_delay_hours"),
        )
    )
