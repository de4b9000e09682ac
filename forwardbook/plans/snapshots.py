"""The snapshot tables and their life cycle: daily build, backfill, refresh, retention and SQL views.

A snapshot is the forward position of one tenant on one date. There are two tables:

* A, the country snapshot, by financial years, relative departure month, tour and country.
* B, the country-tag snapshot, which adds the tag. Each tag of a booking carries the booking's full
  country values, and untagged bookings are absent, so B must never be summed across tags.

A date counts as present only if both tables have rows for it. Otherwise both are rebuilt, which also
finishes a date that a stopped job left half written.
"""

import logging
import math
from collections import Counter
from collections.abc import Collection, Mapping
from datetime import UTC, date, datetime, timedelta
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bool_or,
    broadcast,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    regexp_extract,
    sequence,
    struct,
    when,
    zeroifnull,
)

from forwardbook.functions.rules import (
    PRIOR_YEARS,
    REPORT_DATE,
    RETENTION_DAYS,
    same_day_across_years,
    is_retained,
    relative_month,
    retention_windows,
)
from forwardbook.operators.bookings import CurrentVersions
from forwardbook.operators.positions import (
    is_open_on_any_date,
    get_open_facts,
    build_position_events,
    build_position_spans,
)
from forwardbook.schemas import (
    COUNTRY_COLUMNS,
    COUNTRY_FEED,
    HEADER_FEED,
    MONEY_TOTAL,
    SNAPSHOT_FOLDERS,
    TAG_FEED,
    TENANTS,
    VERSION_KEY,
)
from forwardbook.sources.bucketed import tagged_facts
from forwardbook.sources.store import (
    BROADCAST_ROW_LIMIT,
    COUNTRY_FACTS,
    COUNTRY_SNAPSHOT,
    SNAPSHOT_KEY,
    TAG_SNAPSHOT,
    Partition,
    Table,
    get_built_snapshot_partitions,
    ensure_checkpoint_dir,
    recover_interrupted_writes,
    list_partitions,
    log_snapshot_dates,
    new_output_dir,
    read_partitions,
    read_table,
    replace_partitions,
    run_concurrently,
    read_snapshot_statuses,
    init_snapshot_log,
)

logger = logging.getLogger(__name__)

SNAPSHOT_TABLES = {"a": COUNTRY_SNAPSHOT, "b": TAG_SNAPSHOT}
TENANT_DATE = ["tenant_id", "snapshot_date"]
TENANT_DATE_TYPES = {"tenant_id": pa.string(), "snapshot_date": pa.date32()}
# A range of dates is dealt to tasks in blocks of this many days, and a task generates about this many rows.
BLOCK_DAYS, TASK_ROWS = 8, 2_000_000

POSITION_BY_TOUR_TYPE = """
    SELECT 'all' AS scope, tenant_id, departure_fy, tour_type,
           CAST(SUM(booking_value) AS DECIMAL(28, 2)) AS booking_value, SUM(no_of_pax) AS no_of_pax
    FROM snapshot_country
    WHERE snapshot_date = :snapshot_date AND rdm <= :last_month
    GROUP BY tenant_id, departure_fy, tour_type
    UNION ALL
    SELECT 'tag', tenant_id, departure_fy, tour_type,
           CAST(SUM(booking_value) AS DECIMAL(28, 2)), SUM(no_of_pax)
    FROM snapshot_country_tag
    WHERE snapshot_date = :snapshot_date AND rdm <= :last_month AND tag_name = :tag
    GROUP BY tenant_id, departure_fy, tour_type
"""


def build_snapshot(facts: DataFrame, dates: list[date]) -> DataFrame:
    """The snapshot rows of some dates: table A from country facts, table B if they carry a ``tag_name``."""
    key = [*SNAPSHOT_KEY, "tag_name"] if "tag_name" in facts.columns else SNAPSHOT_KEY
    return (
        get_open_facts(facts, dates)
        .groupBy(*key)
        .agg(
            zeroifnull(F.sum("booking_value")).alias("booking_value"),
            zeroifnull(F.sum("no_of_pax")).alias("no_of_pax"),
        )
    )


def snapshot_country(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    snapshot_date: date = REPORT_DATE,
) -> DataFrame:
    """Write table A for a date and its prior years straight from the feeds, and return those dates as stored."""
    store = store or new_output_dir(spark, "store")
    ensure_checkpoint_dir(spark)
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )

    dates = same_day_across_years(snapshot_date)
    facts = CurrentVersions.of(headers, is_open_on_any_date(dates)).facts(
        countries, COUNTRY_COLUMNS
    )
    rows = build_snapshot(facts, dates).checkpoint()
    tenants = [
        row.tenant_id for row in headers.select("tenant_id").distinct().collect()
    ]
    replace_partitions(rows, set(product(tenants, dates)), store, COUNTRY_SNAPSHOT)
    return read_table(spark, store, COUNTRY_SNAPSHOT, periods=dates)


def snapshot_country_tag(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    snapshot_date: date = REPORT_DATE,
) -> DataFrame:
    """Write table B for a date and its prior years straight from the feeds, and return those dates as stored."""
    store = store or new_output_dir(spark, "store")
    ensure_checkpoint_dir(spark)
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")

    dates = same_day_across_years(snapshot_date)
    current = CurrentVersions.of(headers, is_open_on_any_date(dates))
    version_tags = (
        current.screen.apply(tags).select(*VERSION_KEY, "tag_name").distinct()
    )
    rows = build_snapshot(
        current.facts(countries, COUNTRY_COLUMNS).join(version_tags, VERSION_KEY), dates
    ).checkpoint()
    tenants = [
        row.tenant_id for row in headers.select("tenant_id").distinct().collect()
    ]
    replace_partitions(rows, set(product(tenants, dates)), store, TAG_SNAPSHOT)
    return read_table(spark, store, TAG_SNAPSHOT, periods=dates)


def find_existing_dates(
    spark: SparkSession,
    store: str,
    tenants: Collection[str] | None = None,
    dates: Collection[date] | None = None,
) -> set[Partition]:
    """The tenants and dates for which both tables have rows. No snapshot file is opened."""
    in_a, in_b = (
        get_built_snapshot_partitions(spark, store, table, tenants, dates)
        for table in SNAPSHOT_TABLES.values()
    )
    return {key for key in in_a if in_a[key] and in_b.get(key)}


def compute_snapshot_totals(spark: SparkSession, store: str) -> DataFrame:
    """Control totals per tenant and stored date: the rows in both tables, and the sums of table A."""
    table_a = read_table(spark, store, COUNTRY_SNAPSHOT).select(
        *TENANT_DATE, "booking_value", "no_of_pax"
    )
    table_b = read_table(spark, store, TAG_SNAPSHOT).select(
        *TENANT_DATE, lit(True).alias("in_b")
    )
    return (
        table_a.unionByName(table_b, allowMissingColumns=True)
        .groupBy(*TENANT_DATE)
        .agg(
            count_if(col("in_b").isNull()).alias("snapshot_a_rows"),
            F.count("in_b").alias("snapshot_b_rows"),
            zeroifnull(F.sum("booking_value")).cast(MONEY_TOTAL).alias("booking_value"),
            zeroifnull(F.sum("no_of_pax")).alias("no_of_pax"),
        )
    )


def find_tenants_with_facts(
    spark: SparkSession, store: str, tenants: Collection[str] | None
) -> set[str]:
    """Which tenants have country facts. Only a tenant's last partition is opened, unless that has been emptied."""
    recover_interrupted_writes(spark, store, tenants)
    partitions, found = (
        sorted(list_partitions(spark, store, COUNTRY_FACTS, tenants)),
        set(),
    )
    for candidates in (
        {partition[0]: partition for partition in partitions}.values(),
        partitions,
    ):
        if in_doubt := [
            partition for partition in candidates if partition[0] not in found
        ]:
            facts = read_partitions(spark, store, COUNTRY_FACTS, in_doubt)
            found |= {
                row.tenant_id for row in facts.select("tenant_id").distinct().collect()
            }
    return found


def find_dates_to_build(
    spark: SparkSession,
    store: str,
    snapshot_date: date,
    prior_years: int,
    tenants: Collection[str] | None = None,
) -> dict[str, list[date]]:
    """What to build for each tenant with country facts: the date itself, and the prior years that a table lacks."""
    tenants = find_tenants_with_facts(spark, store, tenants)
    prior_dates = same_day_across_years(snapshot_date, prior_years)[1:]
    present = find_existing_dates(spark, store, tenants, prior_dates)
    return {
        tenant: [
            snapshot_date,
            *(day for day in prior_dates if (tenant, day) not in present),
        ]
        for tenant in tenants
    }


def expire_snapshots(
    spark: SparkSession,
    store: str,
    run_date: date,
    retention_days: int = RETENTION_DAYS,
    prior_years: int = PRIOR_YEARS,
    tenants: Collection[str] | None = None,
    keep_later_dates: bool = False,
) -> None:
    """Mark the dates outside the retention windows as expired, going by the log of live dates alone.

    From then on every job and view leaves them out, and ``removable_folders`` lists them for the store's owner.
    """
    windows = retention_windows(run_date, retention_days, prior_years)
    if keep_later_dates:
        windows.append((run_date, date.max))
    for table in SNAPSHOT_TABLES.values():
        init_snapshot_log(spark, store, table)
        live = read_snapshot_statuses(spark, store, table, tenants)
        expired = [
            (tenant, day)
            for tenant, day in live
            if not any(first <= day <= last for first, last in windows)
        ]
        log_snapshot_dates(spark, store, table, dict.fromkeys(expired, "expired"))


def run_snapshots(
    spark: SparkSession,
    store: str,
    snapshot_date: date | None = None,
    retention_days: int = RETENTION_DAYS,
    prior_years: int = PRIOR_YEARS,
    tenants: Collection[str] | None = None,
    keep_later_dates: bool = False,
    due: Mapping[str, Collection[date]] | None = None,
) -> dict[str, dict[str, int]]:
    """The daily snapshot job: rebuild a date (today by default), fill in its prior years, apply retention.

    Tenants without country facts are left untouched. ``due`` can name the dates to rebuild per tenant
    instead. Retention also expires dates after ``snapshot_date``, so pass ``keep_later_dates`` when
    replaying a past date on a live store.

    Returns, per tenant, the date's rows in both tables and the number of other dates built.
    """
    ensure_checkpoint_dir(spark)
    snapshot_date = snapshot_date or datetime.now(UTC).date()
    due = (
        find_dates_to_build(spark, store, snapshot_date, prior_years, tenants)
        if due is None
        else due
    )
    if not due:
        return {}
    targets = {(tenant, day) for tenant, days in due.items() for day in days}
    dates = sorted({day for _, day in targets})
    is_due = lit(False)
    for day in dates:
        is_due |= (col("snapshot_date") == day) & col("tenant_id").isin(
            [key for key in due if day in due[key]]
        )

    is_relevant = is_open_on_any_date(dates) & (
        col("booking_month") <= f"{dates[-1]:%Y-%m}"
    )
    countries = read_table(spark, store, COUNTRY_FACTS, due).filter(is_relevant)
    tagged = tagged_facts(spark, store, due, is_relevant)

    def write(table: Table) -> Mapping[Partition, int]:
        rows = build_snapshot(
            tagged if table == TAG_SNAPSHOT else countries, dates
        ).filter(is_due)
        return replace_partitions(rows.checkpoint(), targets, store, table)

    counts = {
        tenant: {"backfill_dates": len(set(days) - {snapshot_date})}
        for tenant, days in due.items()
    }
    for letter, written in zip(
        SNAPSHOT_TABLES, run_concurrently(spark, write, SNAPSHOT_TABLES.values())
    ):
        for tenant in due:
            counts[tenant][f"snapshot_{letter}_rows"] = written.get(
                (tenant, snapshot_date), 0
            )

    expire_snapshots(
        spark, store, snapshot_date, retention_days, prior_years, due, keep_later_dates
    )
    return counts


def rows_per_day(spans: DataFrame) -> dict[Partition, int]:
    """How many snapshot rows some spans give per tenant and date, worked out from their ends alone."""
    ends = array(
        struct(col("from_date").alias("day"), lit(1).alias("change")),
        struct(date_add("to_date", 1).alias("day"), lit(-1).alias("change")),
    )
    by_day = Window.partitionBy("tenant_id").orderBy("day")
    counts = (
        spans.select("tenant_id", inline(ends))
        .groupBy("tenant_id", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "rows": F.sum("change").over(by_day),
                "last_day": date_sub(lead("day").over(by_day), 1),
            }
        )
        .filter(col("rows") > 0)
        .select("tenant_id", explode(sequence("day", "last_day")), "rows")
    )
    return {(tenant, day): rows for tenant, day, rows in counts.collect()}


def explode_spans_to_days(
    spans: DataFrame, row_counts: Mapping[Partition, int], first: date, last: date
) -> DataFrame:
    """The snapshot rows that spans give for the tenants and dates of ``row_counts``, spread over tasks for writing.

    A span is shuffled once per block of days, and its rows are generated in the task that writes them. Blocks go to
    the tasks in turn, and one with too many rows is shared by several. Days that are not asked for are left out.

    A task sorts its spans before it generates their rows. Each day's rows thus come in the order of their file, and
    the writer's sort, which sees many times as many, only has to pull a block's days apart.
    """
    spark = spans.sparkSession
    sizes = Counter()
    wanted = Counter()
    for (tenant, day), count in sorted(row_counts.items()):
        block, place = divmod((day - first).days, BLOCK_DAYS)
        sizes[tenant, block] += count
        wanted[tenant, block] |= 1 << place
    tasks = max(
        math.ceil(sizes.total() / TASK_ROWS),
        min(len(sizes), spark.sparkContext.defaultParallelism),
        1,
    )
    shares = [math.ceil(size / TASK_ROWS) for size in sizes.values()]
    turns = [
        (*key, turn, share, wanted[key])
        for key, turn, share in zip(sizes, accumulate(shares, initial=0), shares)
    ]
    types = {
        "tenant_id": pa.string(),
        **dict.fromkeys(["block", "turn", "share", "wanted_days"], pa.int32()),
    }
    blocks = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(turns, pa.struct(types)))
    )

    # Days are counted from the first of the range, and then from the first of their block.
    start = datediff(greatest("from_date", lit(first)), lit(first))
    end = datediff(least("to_date", lit(last)), lit(first))
    own_blocks = sequence(
        *[floor(day / BLOCK_DAYS).cast("int") for day in (start, end)]
    )
    block_start = col("block") * BLOCK_DAYS
    places = sequence(
        greatest(start - block_start, lit(0)),
        least(end - block_start, lit(BLOCK_DAYS - 1)),
    )
    task = pmod(col("turn") + pmod(F.hash(*spans.columns), col("share")), lit(tasks))
    file_order = [
        "departure_month",
        *(name for name in TAG_SNAPSHOT.row_order if name in spans.columns),
    ]
    return (
        spans.filter((col("from_date") <= last) & (col("to_date") >= first))
        .withColumn("block", explode(own_blocks))
        .join(
            broadcast(blocks) if len(turns) <= BROADCAST_ROW_LIMIT else blocks,
            ["tenant_id", "block"],
        )
        .repartitionById(tasks, task)
        .sortWithinPartitions("tenant_id", "block", *file_order)
        .withColumn("place", explode(places))
        .filter(bit_get("wanted_days", "place") == 1)
        .withColumn("snapshot_date", date_add(lit(first), block_start + col("place")))
        .withColumn("rdm", relative_month(col("departure_month"), col("snapshot_date")))
    )


def write_date_range(
    spark: SparkSession, store: str, wanted: set[Partition], days_per_step: int
) -> set[Partition]:
    """Write both snapshots for the ``wanted`` tenants and dates, and return those that received rows.

    The facts are turned into spans once per table, however many dates there are, and each day's rows are
    generated once. The dates are written in steps, so a job that is stopped keeps what it has finished.
    """
    if not wanted:
        return set()
    tenants, days = map(set, zip(*wanted))
    start, end = min(days), max(days)

    is_relevant = (col("booking_month") <= f"{end:%Y-%m}") & (
        col("departure_date") >= start
    )
    countries = read_table(spark, store, COUNTRY_FACTS, tenants).filter(is_relevant)
    tagged = tagged_facts(spark, store, tenants, is_relevant)
    dimensions = [
        "booking_fy",
        "departure_fy",
        "tour_type",
        "tour_generic_code",
        "country_code",
        "country_name",
    ]
    events = {
        COUNTRY_SNAPSHOT: build_position_events(countries, dimensions, start, end),
        TAG_SNAPSHOT: build_position_events(
            tagged, [*dimensions, "tag_name"], start, end
        ),
    }
    spans = dict(
        zip(
            events,
            run_concurrently(
                spark,
                lambda own: build_position_spans(own).checkpoint(),
                events.values(),
            ),
        )
    )
    row_counts = dict(zip(spans, run_concurrently(spark, rows_per_day, spans.values())))

    written = set()
    for offset in range(0, (end - start).days + 1, days_per_step):
        first = start + timedelta(days=offset)
        last = min(end, first + timedelta(days=days_per_step - 1))
        step = [(tenant, day) for tenant, day in wanted if first <= day <= last]

        def write(table: Table) -> Mapping[Partition, int]:
            step_counts = {
                key: row_counts[table][key] for key in step if key in row_counts[table]
            }
            rows = explode_spans_to_days(spans[table], step_counts, first, last)
            return replace_partitions(
                rows, step, store, table, step_counts, are_spread=True
            )

        written.update(*run_concurrently(spark, write, spans))
        logger.info("Wrote the snapshots from %s to %s", first, last)
    return written


def backfill(
    spark: SparkSession,
    store: str,
    tenants: Collection[str],
    first_day: date,
    last_day: date,
    enabled: bool = False,
    tenant_id: str | None = None,
    inventory: DataFrame | None = None,
    days_per_step: int = 731,
) -> DataFrame | None:
    """Build both snapshots for every date of a range that the store lacks, for all ``tenants`` or one.

    This can write years of data, so it does nothing unless ``enabled``. It applies no retention, but the
    next daily run does: widen that to keep the whole range. An ``inventory`` from ``snapshot_inventory``
    can stand in for looking at the store. A backfill that was stopped is resumed by running it again.

    Returns each date of each tenant with facts as 'built', if any row was written for it, or 'skipped'.
    """
    if not enabled:
        logger.warning("The backfill is not enabled, so nothing is built")
        return None
    if first_day > last_day:
        raise ValueError(
            f"The range starts on {first_day}, after its end on {last_day}"
        )
    if tenant_id is not None:
        if tenant_id not in tenants:
            raise ValueError(f"Unknown tenant {tenant_id!r}")
        tenants = [tenant_id]
    ensure_checkpoint_dir(spark)

    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    calendar = set(product(find_tenants_with_facts(spark, store, tenants), days))
    if inventory is None:
        present = find_existing_dates(spark, store, tenants)
    else:
        present = set(
            inventory.filter(col("has_a") & col("has_b")).select(*TENANT_DATE).collect()
        )
    built = write_date_range(spark, store, calendar - present, days_per_step)

    logger.info("Built %d of the tenants' %d dates", len(built), len(calendar))
    actions = [(*key, "built" if key in built else "skipped") for key in calendar]
    columns = pa.struct(TENANT_DATE_TYPES | {"action": pa.string()})
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(actions, columns)))


def refresh_snapshot(
    facts: DataFrame, store: str, table: Table, dates: list[date]
) -> DataFrame:
    """Bring stored dates up to date with the facts, rewriting only those whose content has changed.

    Returns, per tenant and date, how many rows were added, removed or changed, whether the date was
    ``refreshed``, and its total value before and, as read back, after.
    """
    spark = facts.sparkSession
    ensure_checkpoint_dir(spark)
    old = read_table(spark, store, table, periods=dates)
    new = build_snapshot(facts, dates).checkpoint()

    # Inside a struct, null dimensions match each other.
    dimensions = struct(
        *new.drop(*TENANT_DATE, "booking_value", "no_of_pax").columns
    ).alias("dimensions")
    measures = struct("booking_value", "no_of_pax")
    differences = (
        old.select(*TENANT_DATE, dimensions, measures.alias("old"))
        .join(
            new.select(*TENANT_DATE, dimensions, measures.alias("new")),
            [*TENANT_DATE, "dimensions"],
            "full",
        )
        .groupBy(*TENANT_DATE)
        .agg(
            count_if(col("old").isNull()).alias("rows_added"),
            count_if(col("new").isNull()).alias("rows_removed"),
            count_if(col("old") != col("new")).alias("rows_changed"),
            bool_or(~col("old").eqNullSafe(col("new"))).alias("refreshed"),
            zeroifnull(F.sum("old.booking_value")).cast(MONEY_TOTAL).alias("old_value"),
        )
        .checkpoint()
    )
    stale = differences.filter(col("refreshed")).select(*TENANT_DATE)
    stale_dates = [tuple(row) for row in stale.collect()]
    if len(stale_dates) <= BROADCAST_ROW_LIMIT:
        stale = broadcast(stale)
    replace_partitions(
        new.join(stale, TENANT_DATE, "left_semi"), stale_dates, store, table
    )

    new_values = (
        read_table(spark, store, table, periods=dates)
        .groupBy(*TENANT_DATE)
        .agg(F.sum("booking_value").cast(MONEY_TOTAL).alias("new_value"))
    )
    return differences.join(new_values, TENANT_DATE, "left").withColumn(
        "new_value", zeroifnull("new_value")
    )


def register_views(spark: SparkSession, store: str) -> None:
    """Expose all tenants' snapshots to SQL as ``snapshot_country`` and ``snapshot_country_tag``.

    A view covers the files that exist when it is registered, so register again after a snapshot job.
    """
    read_table(spark, store, COUNTRY_SNAPSHOT).createOrReplaceTempView(
        "snapshot_country"
    )
    read_table(spark, store, TAG_SNAPSHOT).createOrReplaceTempView(
        "snapshot_country_tag"
    )


def snapshot_views(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    snapshot_date: date = REPORT_DATE,
    last_month: int = 12,
    tag: str = "Wildlife",
) -> DataFrame:
    """Publish both snapshots as SQL views, and ask them for the position by tour type, overall and for a tag."""
    store = store or new_output_dir(spark, "store")
    snapshot_country(spark, data_dir, store, snapshot_date)
    snapshot_country_tag(spark, data_dir, store, snapshot_date)
    register_views(spark, store)
    return spark.sql(
        POSITION_BY_TOUR_TYPE,
        args={"snapshot_date": snapshot_date, "last_month": last_month, "tag": tag},
    )


def parse_folder_date() -> Column:
    """The date of an entry in a store listing, or null unless it is a folder named exactly after a real one."""
    text = regexp_extract(
        "entry_name", r"\ASnapshotDate=((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\z", 1
    )
    return when(col("is_folder"), text.try_cast("date"))


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which snapshot dates each tenant has, and in which table, according to a listing of the store."""
    folders = spark.read.schema(SNAPSHOT_FOLDERS).parquet(
        f"{data_dir}/snapshot_folders.parquet"
    )
    table_name = col("table_name")
    return (
        folders.filter(
            col("has_data") & table_name.isin(COUNTRY_SNAPSHOT.name, TAG_SNAPSHOT.name)
        )
        .withColumn("snapshot_date", parse_folder_date())
        .filter(col("snapshot_date").isNotNull())
        .groupBy(*TENANT_DATE)
        .agg(
            *[
                bool_or(table_name == table.name).alias(f"has_{letter}")
                for letter, table in SNAPSHOT_TABLES.items()
            ]
        )
    )


def missing_snapshot_dates(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """The dates of a range for which a configured tenant lacks table 'a', 'b' or 'both' in a store listing.

    The range defaults to the prior years up to the day before the run. ``is_prior_year_date`` marks the
    dates that the daily run fills in by itself. The others need a backfill.
    """
    prior_dates = same_day_across_years(run_date)[1:]
    first_day = first_day or prior_dates[-1]
    last_day = last_day or run_date - timedelta(days=1)
    if first_day > last_day:
        raise ValueError(
            f"The range starts on {first_day}, after its end on {last_day}"
        )
    tenants = spark.read.schema(TENANTS).parquet(f"{data_dir}/tenants.parquet")

    has_a, has_b = col("has_a"), col("has_b")
    return (
        tenants.withColumn(
            "snapshot_date", explode(sequence(lit(first_day), lit(last_day)))
        )
        .join(snapshot_inventory(spark, data_dir), TENANT_DATE, "left")
        .filter(~(has_a & has_b).eqNullSafe(True))
        .select(
            *TENANT_DATE,
            when(has_a, "b").when(has_b, "a").otherwise("both").alias("missing"),
            col("snapshot_date").isin(prior_dates).alias("is_prior_year_date"),
        )
    )


def retention_plan(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    retention_days: int = RETENTION_DAYS,
    prior_years: int = PRIOR_YEARS,
) -> DataFrame:
    """Decide for each entry of a store listing whether to 'keep' it, 'delete' it, or 'ignore' it as undated."""
    folders = spark.read.schema(SNAPSHOT_FOLDERS).parquet(
        f"{data_dir}/snapshot_folders.parquet"
    )
    day = col("snapshot_date")
    action = (
        when(day.isNull(), "ignore")
        .when(is_retained(day, run_date, retention_days, prior_years), "keep")
        .otherwise("delete")
    )
    return folders.withColumn("snapshot_date", parse_folder_date()).select(
        "tenant_id", "table_name", "entry_name", "snapshot_date", action.alias("action")
    )
