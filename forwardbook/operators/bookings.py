"""Build booking versions, fingerprints, current state and the two fact tables from the change feeds.

The feeds contain duplicate rows and the full version history of every booking. Deduplication and
latest-version selection use ``max_by`` or ``min_by``. Spark partially aggregates these before the
shuffle, so a booking with millions of versions or duplicates emits one row per task, and columns
that a caller does not use are pruned.

Jobs that process whole versions handle such skewed (``crowded``) bookings separately. All other
bookings are shuffled once by booking key, and later steps reuse that partitioning.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    date_format,
    desc,
    exists,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from forwardbook.functions.groups import GroupSizes, repartition_by_key
from forwardbook.functions.rules import (
    financial_year,
    is_cancellation,
    is_valid_header,
    is_applicable_header,
    utc_day,
)
from forwardbook.functions.screens import KeyScreen
from forwardbook.schemas import (
    BOOKING_KEY,
    COUNTRY_COLUMNS,
    COUNTRY_FEED,
    HEADER_COLUMNS,
    HEADER_FEED,
    TAG_COLUMNS,
    TAG_FEED,
    VERSION_KEY,
)
from forwardbook.sources.store import ensure_checkpoint_dir


def deduplicate_headers(headers: DataFrame) -> DataFrame:
    """Return the most recently fetched valid header row for each version."""
    return (
        headers.filter(is_valid_header())
        .groupBy(*VERSION_KEY)
        .agg(*[max_by(name, "row_seq").alias(name) for name in HEADER_COLUMNS])
    )


def get_live_bookings(headers: DataFrame) -> DataFrame:
    """Return the header of each booking's latest applicable version, excluding cancelled bookings.

    Invalid and failed versions leave the previous state unchanged, and a later version can reinstate a
    cancelled booking.
    """
    return (
        deduplicate_headers(headers)
        .filter(is_applicable_header())
        .groupBy(*BOOKING_KEY)
        .agg(
            F.max("modified_at").alias("modified_at"),
            *[max_by(name, "modified_at").alias(name) for name in HEADER_COLUMNS],
        )
        .filter(~is_cancellation())
    )


def get_live_bookings_as_of(
    headers: DataFrame, snapshot_dates: list[date]
) -> DataFrame:
    """Return the live bookings per ``snapshot_date``, using only versions saved by the end of that day."""
    return (
        deduplicate_headers(headers)
        .filter(is_applicable_header())
        .withColumn("snapshot_date", explode(lit(snapshot_dates)))
        .filter(utc_day(col("modified_at")) <= col("snapshot_date"))
        .groupBy(*BOOKING_KEY, "snapshot_date")
        .agg(
            F.max("modified_at").alias("modified_at"),
            *[max_by(name, "modified_at").alias(name) for name in HEADER_COLUMNS],
        )
        .filter(~is_cancellation())
    )


def deduplicate_child_rows(child_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Return the first fetched row per version and country, or per version and tag.

    ``columns`` is ``COUNTRY_COLUMNS`` or ``TAG_COLUMNS``. Its first entry is the child key, in which
    null is treated like any other value.
    """
    child_key, *attributes = columns
    return child_rows.groupBy(*VERSION_KEY, child_key).agg(
        *[min_by(name, "row_seq").alias(name) for name in attributes],
        F.min("row_seq").alias("row_seq"),
    )


def fact_attributes() -> list[Column]:
    """Return the fact columns derived from the booking header: dates, tour, months and financial years."""
    return [
        col("booking_date"),
        col("departure_date"),
        col("tour_type"),
        col("tour_generic_code"),
        date_format("booking_date", "yyyy-MM").alias("booking_month"),
        financial_year(col("booking_date")).alias("booking_fy"),
        date_format("departure_date", "yyyy-MM").alias("departure_month"),
        financial_year(col("departure_date")).alias("departure_fy"),
    ]


def build_facts(
    headers: DataFrame, child_rows: DataFrame, columns: list[str]
) -> DataFrame:
    """Build country or tag facts from the deduplicated child rows of each live booking's current version.

    Child rows are replaced as a set, so a country or tag missing from the latest version is excluded.
    Measures come from the child row. ``modified_at`` is retained so that the version's rows in the other
    child feed can be joined without resolving the headers again.
    """
    bookings = get_live_bookings(headers).select(*VERSION_KEY, *fact_attributes())
    return (
        deduplicate_child_rows(child_rows, columns)
        .drop("row_seq")
        .join(bookings, VERSION_KEY)
    )


@dataclass(frozen=True)
class CurrentVersions:
    """Checkpointed current versions of selected live bookings, with a pre-filter on their version keys.

    ``build_facts`` is a single lazy plan that allows predicate pushdown, but it shuffles the child rows of every
    historical version. This class produces the same facts while dropping the child rows of superseded versions,
    cancelled bookings and unselected bookings at scan time.

    If ``sizes`` covers all the feeds and no booking is skewed, partial aggregation before the shuffle is unnecessary.
    Each feed is then shuffled and sorted once, instead of taking two shuffles and up to four sorts.
    """

    bookings: DataFrame
    screen: KeyScreen
    sizes: GroupSizes | None = None

    @classmethod
    def of(
        cls,
        headers: DataFrame,
        predicate: Column | None = None,
        sizes: GroupSizes | None = None,
    ) -> "CurrentVersions":
        """Resolve the current versions of live bookings, optionally filtered by a ``predicate`` on fact attributes."""
        ensure_checkpoint_dir(headers.sparkSession)
        sizes = sizes if sizes and sizes.is_crowded is None else None
        headers = (
            repartition_by_key(headers, BOOKING_KEY, sizes.tasks) if sizes else headers
        )
        bookings = get_live_bookings(headers).select(*VERSION_KEY, *fact_attributes())
        bookings = (
            bookings if predicate is None else bookings.filter(predicate)
        ).checkpoint()
        return cls(bookings, KeyScreen.of(bookings, VERSION_KEY), sizes)

    def facts(self, child_rows: DataFrame, columns: list[str]) -> DataFrame:
        """Build the bookings' country or tag facts. The pre-filter keeps either all of a version's rows or none."""
        child_rows = self.screen.apply(child_rows)
        child_rows = (
            repartition_by_key(child_rows, VERSION_KEY, self.sizes.tasks)
            if self.sizes
            else child_rows
        )
        return (
            deduplicate_child_rows(child_rows, columns)
            .drop("row_seq")
            .join(self.bookings, VERSION_KEY)
        )


def serialize_row(struct_col: str, columns: list[str]) -> Column:
    """Serialize ``struct_col`` for fingerprinting: the booking number and the field values, delimited by '|'."""
    values = [col("enquiry_no"), *(col(struct_col)[name] for name in columns)]
    return concat_ws(
        "|", *[coalesce(value.cast("string"), lit("NULL")) for value in values]
    )


def deduplicate_entries(entries_col: str, child_key: str) -> Column:
    """Keep the first fetched entry per country or tag in a version's sorted array. A null ``row_seq`` ranks last."""

    def append_if_new(acc: Column, entry: Column) -> Column:
        is_duplicate = exists(
            acc,
            lambda other: other["row"][child_key].eqNullSafe(entry["row"][child_key]),
        )
        return when(is_duplicate, acc).otherwise(array_append(acc, entry))

    all_distinct = (size(entries_col) < 2) | (
        size(array_distinct(f"{entries_col}.name")) == size(entries_col)
    )
    candidates = concat(
        F.filter(entries_col, lambda entry: entry["row_seq"].isNotNull()), entries_col
    )
    deduplicated = sort_array(
        aggregate(candidates, F.slice(entries_col, 1, 0), append_if_new)
    )
    return when(all_distinct, col(entries_col)).otherwise(deduplicated)


def find_duplicate_entries(
    entries_col: str, dedup_col: str, child_key: str, feed: str
) -> Column:
    """Return the feed and ``row_seq`` of a version's child rows that duplicate an earlier row in ``dedup_col``."""

    def is_duplicate(entry: Column) -> Column:
        key = entry["row"][child_key]
        row_seq = entry["row_seq"]
        return ~exists(
            dedup_col,
            lambda x: x["row"][child_key].eqNullSafe(key)
            & x["row_seq"].eqNullSafe(row_seq),
        )

    duplicates = when(
        size(entries_col) > size(dedup_col), F.filter(entries_col, is_duplicate)
    ).otherwise(array())
    return F.transform(
        duplicates,
        lambda entry: struct(
            lit(feed).alias("feed"), entry["row_seq"].alias("row_seq")
        ),
    )


def estimate_booking_sizes(feeds: Sequence[DataFrame]) -> GroupSizes:
    """Estimate which bookings in the feeds are skewed and how many tasks are needed to process all rows."""
    keys = reduce(
        DataFrame.union,
        [feed.filter(col("enquiry_no") > 0).select(*BOOKING_KEY) for feed in feeds],
    )
    return GroupSizes.of(keys, BOOKING_KEY)


def split_by_crowding(
    feeds: Sequence[DataFrame], sizes: GroupSizes | None = None
) -> dict[bool, list[DataFrame]]:
    """Split the feeds into bookings that fit in one task (key False) and skewed bookings, if any (key True)."""
    is_skewed = (sizes or estimate_booking_sizes(feeds)).is_crowded
    if is_skewed is None:
        return {False: list(feeds)}
    return {
        skewed: [feed.filter(is_skewed == skewed) for feed in feeds]
        for skewed in (False, True)
    }


def assemble_versions(
    headers: DataFrame,
    countries: DataFrame,
    tags: DataFrame,
    crowded: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build one row per valid version with its header, ``countries`` and ``tags`` arrays and fingerprint.

    ``canonical_text`` serializes the version independently of the order in which child rows arrived:
    rows are sorted and delimited by '||', and the three feeds are delimited by '|||'. ``data_hash`` is its
    SHA-256. It also covers columns that the facts don't store, so any upstream change is detected.

    Set ``crowded`` if bookings may be skewed. Rows are then deduplicated before being collected, which bounds a
    version's size by the number of countries and tags. Otherwise a single shuffle is enough, and the result is
    partitioned by booking. In that case it also includes the header's ``row_seq`` and a ``repeats`` array with the
    feed and ``row_seq`` of each duplicate child row.
    For large feeds, pass ``estimate_booking_sizes(feeds).tasks`` as ``num_partitions`` to keep the sort from spilling.
    """
    headers = headers.filter(is_valid_header())
    countries, tags = [
        feed.filter(col("enquiry_no") > 0).dropna(subset=VERSION_KEY)
        for feed in (countries, tags)
    ]
    if crowded:
        headers = deduplicate_headers(headers).withColumn(
            "row_seq", lit(None).cast("long")
        )
        countries, tags = deduplicate_child_rows(
            countries, COUNTRY_COLUMNS
        ), deduplicate_child_rows(tags, TAG_COLUMNS)
    child_cols = {"country": COUNTRY_COLUMNS, "tag": TAG_COLUMNS}
    rows = headers.select(
        *VERSION_KEY, "row_seq", struct(*HEADER_COLUMNS).alias("header")
    )
    for feed, (child, cols) in zip((countries, tags), child_cols.items()):
        child_rows = feed.select(*VERSION_KEY, "row_seq", struct(*cols).alias(child))
        rows = rows.unionByName(child_rows, allowMissingColumns=True)

    # Headers sort last and only their window frames include the child rows, so arrays are never copied onto child rows.
    is_header = col("header").isNotNull()
    version_window = Window.partitionBy(*VERSION_KEY).orderBy("turn")
    window_exprs = {
        "latest": F.max(when(is_header, struct("row_seq", "header"))).over(
            version_window
        ),
        "next_turn": lead("turn").over(version_window),
    }
    for child, cols in child_cols.items():
        sort_key = coalesce(col(child)[cols[0]], lit("NULL")).alias("name")
        entry = struct(
            sort_key,
            "row_seq",
            serialize_row(child, cols).alias("text"),
            col(child).alias("row"),
        )
        entries = collect_list(when(col(child).isNotNull(), entry))
        window_exprs[f"{child}_rows"] = entries.over(
            version_window.rangeBetween(Window.unboundedPreceding, -1)
        )

    # Keep the last fetched header and the first fetched row for each country and tag.
    versions = (
        repartition_by_key(
            rows, VERSION_KEY if crowded else BOOKING_KEY, num_partitions
        )
        .withColumn("turn", is_header.cast("int"))
        # Sort before serializing the child rows. The window's implicit sort would have to buffer those strings.
        .sortWithinPartitions(*VERSION_KEY, "turn")
        .select(
            *VERSION_KEY, *[column.alias(name) for name, column in window_exprs.items()]
        )
        .filter(col("latest").isNotNull() & col("next_turn").isNull())
        .withColumns(
            {f"{child}_rows": sort_array(f"{child}_rows") for child in child_cols}
        )
        .withColumns(
            {
                f"{child}_kept": deduplicate_entries(f"{child}_rows", cols[0])
                for child, cols in child_cols.items()
            }
        )
    )
    serialized = [
        serialize_row("latest.header", HEADER_COLUMNS),
        *[array_join(f"{child}_kept.text", "||") for child in child_cols],
    ]
    duplicates = [
        find_duplicate_entries(f"{child}_rows", f"{child}_kept", cols[0], child)
        for child, cols in child_cols.items()
    ]
    return versions.select(
        *VERSION_KEY,
        "latest.header.*",
        sort_array("country_kept.row").alias("countries"),
        sort_array("tag_kept.row").alias("tags"),
        concat_ws("|||", *serialized).alias("canonical_text"),
        *["latest.row_seq", concat(*duplicates).alias("repeats")] * (not crowded),
    ).withColumn("data_hash", sha2("canonical_text", 256))


def transform_versions(
    feeds: Sequence[DataFrame], transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``transform(versions, skewed)`` to the assembled versions of each skew split and union the results."""
    sizes = estimate_booking_sizes(feeds)
    splits = split_by_crowding(feeds, sizes).items()
    results = [
        transform(assemble_versions(*split, skewed, sizes.tasks), skewed)
        for skewed, split in splits
    ]
    return reduce(DataFrame.union, results)


def current_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live booking with the header of its current version."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    return get_live_bookings(headers).select(
        "tenant_id", "enquiry_no", "modified_at", *HEADER_COLUMNS
    )


def assemble_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record per valid version, with its countries and tags as sorted arrays."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")
    columns = [
        "tenant_id",
        "enquiry_no",
        "modified_at",
        *HEADER_COLUMNS,
        "countries",
        "tags",
    ]
    return transform_versions(
        [headers, countries, tags], lambda versions, _: versions.select(*columns)
    )


def booking_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical text and hash of every valid version, for debugging change detection."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")
    columns = ["tenant_id", "enquiry_no", "modified_at", "canonical_text", "data_hash"]
    return transform_versions(
        [headers, countries, tags], lambda versions, _: versions.select(*columns)
    )


def fact_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per live booking and country, with that country's share of the booking value."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    facts = CurrentVersions.of(headers).facts(countries, COUNTRY_COLUMNS)
    return facts.select("tenant_id", "enquiry_no", *COUNTRY_COLUMNS, *fact_attributes())


def fact_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per live booking and tag, with the full booking value, which is not additive across tags."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")
    facts = CurrentVersions.of(headers).facts(tags, TAG_COLUMNS)
    return facts.select("tenant_id", "enquiry_no", *TAG_COLUMNS, *fact_attributes())


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each live booking's child rows against its header, returning one row per finding.

    Snapshots sum the country rows, so a booking without countries ('no_countries'), or whose shares
    don't sum to the header value ('country_value'), is misreported. 'country_pax', 'tag_value' and
    'tag_pax' flag child measures that should equal the header's but don't. Nulls are treated as 0.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")
    value = zeroifnull("booking_value")
    pax = zeroifnull("no_of_pax")

    bookings = get_live_bookings(headers).select(
        *VERSION_KEY, value.alias("header_value"), pax.alias("header_pax")
    )
    # All rows match a header measure if and only if their minimum and maximum both do.
    country_stats = (
        deduplicate_child_rows(countries, COUNTRY_COLUMNS)
        .groupBy(*VERSION_KEY)
        .agg(
            F.sum(value).alias("country_value"),
            array(F.min(pax), F.max(pax)).alias("country_pax"),
        )
    )
    tag_stats = (
        deduplicate_child_rows(tags, TAG_COLUMNS)
        .groupBy(*VERSION_KEY)
        .agg(
            array(F.min(value), F.max(value)).alias("tag_value"),
            array(F.min(pax), F.max(pax)).alias("tag_pax"),
        )
    )
    findings = array(
        when(col("country_value").isNull(), "no_countries"),
        when(col("country_value") != col("header_value"), "country_value"),
        when(col("country_pax") != array_repeat("header_pax", 2), "country_pax"),
        when(col("tag_value") != array_repeat("header_value", 2), "tag_value"),
        when(col("tag_pax") != array_repeat("header_pax", 2), "tag_pax"),
    )
    return (
        bookings.join(country_stats, VERSION_KEY, "left")
        .join(tag_stats, VERSION_KEY, "left")
        .select(
            "tenant_id",
            "enquiry_no",
            explode(findings).alias("finding"),
            "header_value",
            zeroifnull("country_value").alias("country_value"),
        )
        .filter(col("finding").isNotNull())
    )


def country_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every name received for each country code, flagging the latest one for display."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )

    newest_first = Window.partitionBy("tenant_id", "country_code").orderBy(
        desc("last_seen"), desc("country_name")
    )
    return (
        deduplicate_child_rows(countries, COUNTRY_COLUMNS)
        .filter(col("country_code").isNotNull() & col("country_name").isNotNull())
        .join(deduplicate_headers(headers), VERSION_KEY, "left_semi")
        .groupBy("tenant_id", "country_code", "country_name")
        .agg(
            count("*").alias("versions"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .withColumn("is_latest", row_number().over(newest_first) == 1)
    )
