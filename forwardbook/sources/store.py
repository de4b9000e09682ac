"""Read and write the store, a directory of plain Parquet tables shared by all tenants.

    <store>/fact_bookingcountries/tenant_id=<id>/BookingMonth=<yyyy-MM>/KeyRange=<n>/
    <store>/fact_bookingtags/tenant_id=<id>/BookingMonth=<yyyy-MM>/KeyRange=<n>/
    <store>/booking_state/tenant_id=<id>/KeyRange=<n>/
    <store>/feed_journal/tenant_id=<id>/KeyRange=<n>/
    <store>/fact_bookingcountries_snapshot/tenant_id=<id>/SnapshotDate=<yyyy-MM-dd>/
    <store>/fact_bookingcountries_snapshot_country_tag/tenant_id=<id>/SnapshotDate=<yyyy-MM-dd>/
    <store>/cancelled_bookings/tenant_id=<id>/
    <store>/quarantine/tenant_id=<id>/
    <store>/raw_quarantine/tenant_id=<id>/
    <store>/run_log/tenant_id=<id>/
    <store>/snapshot_log/<table>/tenant_id=<id>/
    <store>/bucketed_facts/<number>/

A *partition* is a leaf directory. A *key range* is a block of consecutive booking numbers. A booking's number
determines its directory, so the cost of looking it up and rewriting it does not grow with its month or tenant.

Partitions are either appended to or fully overwritten with Spark's built-in writer. A partition that becomes empty
is overwritten with a zero-row file, so any Parquet reader sees the correct data. A partition that accumulates many
small files from appends is compacted.

Jobs only delete paths they created in the same run. An expired snapshot date is therefore only marked as expired
in ``snapshot_log``. No job reads its files again, and the store's owner can delete its directory at any time.

Only one job may write to a store at a time.
"""

import logging
import math
import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import date
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    current_timestamp,
    expr,
    floor,
    lit,
    pmod,
    struct,
    substring_index,
    zeroifnull,
)
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from forwardbook import schemas

logger = logging.getLogger(__name__)

# Keys are broadcast only after a count confirms that they are within this limit.
BROADCAST_ROW_LIMIT = 1_000_000
# Up to this many rows, write time is dominated by opening files rather than writing data.
SMALL_WRITE_ROWS = 1_000_000
CONCURRENT_JOBS = 8
# The config key that caps file listing parallelism, and the lock that concurrent jobs hold while changing it.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_LOCK = threading.RLock()
# The size and number of key ranges. Ranges wrap around, which bounds the directory count for sparse booking numbers.
# Both are part of the storage layout: a store must be read with the values it was written with.
BOOKINGS_PER_RANGE, KEY_RANGES = 20_000, 4096
# Rows per Parquet page in tables that are looked up by key, so that key filters can skip individual pages.
LOOKUP_PAGE_ROWS = 1000
# Compaction targets this many rows per file. It triggers automatically when a partition's small files outnumber its
# large files by more than SPARE_FILES, so larger tables are rewritten less often.
COMPACT_FILE_ROWS = 1_000_000
SMALL_FILE_BYTES = 1 << 22
SPARE_FILES = 8

# The directory name for each partition column, and a glob that matches its values.
PERIOD_FOLDERS = {
    "booking_month": ("BookingMonth", "*[0-9]-[0-9][0-9]"),
    "snapshot_date": ("SnapshotDate", "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"),
    "key_range": ("KeyRange", "*[0-9]"),
}
# The directory for bucketed copies of the fact tables, numbered in the order they were started.
BUCKETED_FACTS = "bucketed_facts"
# The staging subdirectory that holds tables in their final layout, structured like a store.
LAID_OUT = "_tables"
# Spark's placeholder for an empty partition value in a directory name.
EMPTY_FOLDER_VALUE = "__HIVE_DEFAULT_PARTITION__"

# A tenant ID followed by one value for each of the table's partition levels.
Partition = tuple[str | date, ...]


def key_range() -> Column:
    """Return a booking's key range. Booking numbers are sequential, so most changes fall in the latest few ranges."""
    return pmod(
        floor(zeroifnull("enquiry_no") / BOOKINGS_PER_RANGE), lit(KEY_RANGES)
    ).cast("string")


@dataclass(frozen=True)
class Table:
    """A stored table, partitioned by tenant, then by its ``period`` column if any, then by key range if ``by_key``.

    ``is_appended`` marks tables that jobs append to. If ``latest`` names a version column, only the row with the
    highest version for each tenant and ``row_order`` key is current, and compaction drops the others.
    """

    name: str
    schema: StructType
    period: str | None = None
    row_order: tuple[str, ...] = ()
    by_key: bool = False
    is_appended: bool = False
    latest: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def levels(self) -> list[str]:
        """The partition columns below the tenant level."""
        return [self.period] * bool(self.period) + ["key_range"] * self.by_key

    @property
    def folders(self) -> list[str]:
        return ["tenant_id", *(PERIOD_FOLDERS[level][0] for level in self.levels)]

    def with_levels(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns, adding ``key_range`` if the table is partitioned by it."""
        return rows.select(
            *self.columns, *[key_range().alias("key_range")] * self.by_key
        )

    def in_folders(self, rows: DataFrame) -> DataFrame:
        """Select the columns to write, with partition columns renamed to their directory names."""
        return self.with_levels(rows).withColumnsRenamed(
            dict(zip(self.levels, self.folders[1:]))
        )

    def current_rows(self, rows: DataFrame) -> DataFrame:
        """Deduplicate to the latest row per key if the table has a ``latest`` column."""
        if not self.latest:
            return rows
        key = ["tenant_id", *self.row_order]
        version_struct = struct(
            self.latest,
            *[name for name in self.columns if name not in [*key, self.latest]],
        )
        return (
            rows.groupBy(*key)
            .agg(F.max(version_struct).alias("last"))
            .select(*key, "last.*")
            .select(*self.columns)
        )


BOOKING_KEY_FIELDS = [
    StructField("tenant_id", StringType()),
    StructField("enquiry_no", LongType()),
]
FACT_ATTRIBUTE_FIELDS = [
    StructField("booking_date", DateType()),
    StructField("departure_date", DateType()),
    StructField("tour_type", StringType()),
    StructField("tour_generic_code", StringType()),
    StructField("booking_month", StringType()),
    StructField("booking_fy", StringType()),
    StructField("departure_month", StringType()),
    StructField("departure_fy", StringType()),
]
SNAPSHOT_KEY_FIELDS = [
    StructField("tenant_id", StringType()),
    StructField("snapshot_date", DateType()),
    StructField("booking_fy", StringType()),
    StructField("departure_fy", StringType()),
    StructField("rdm", IntegerType()),
    StructField("tour_type", StringType()),
    StructField("tour_generic_code", StringType()),
    StructField("country_code", StringType()),
    StructField("country_name", StringType()),
]
SNAPSHOT_KEY = [field.name for field in SNAPSHOT_KEY_FIELDS]
SNAPSHOT_MEASURE_FIELDS = [
    StructField("booking_value", schemas.MONEY_TOTAL),
    StructField("no_of_pax", LongType()),
]

# Facts are sorted by departure date so that snapshot jobs can skip row groups of past departures.
COUNTRY_FACTS = Table(
    "fact_bookingcountries",
    StructType([*BOOKING_KEY_FIELDS, *schemas.COUNTRY_FIELDS, *FACT_ATTRIBUTE_FIELDS]),
    period="booking_month",
    row_order=("departure_date", "enquiry_no"),
    by_key=True,
)
TAG_FACTS = Table(
    "fact_bookingtags",
    StructType([*BOOKING_KEY_FIELDS, *schemas.TAG_FIELDS, *FACT_ATTRIBUTE_FIELDS]),
    period="booking_month",
    row_order=("departure_date", "enquiry_no"),
    by_key=True,
)
# One row per active booking. version_at is the modified_at of the latest applied version.
BOOKING_STATE = Table(
    "booking_state",
    StructType(
        [
            *BOOKING_KEY_FIELDS,
            StructField("booking_month", StringType()),
            StructField("data_hash", StringType()),
            StructField("version_at", TimestampType()),
            StructField("created_on", TimestampType()),
            StructField("updated_on", TimestampType()),
        ]
    ),
    row_order=("enquiry_no",),
    by_key=True,
)
# Cancellations are appended as tombstones, so that a late-arriving older version cannot restore a booking.
CANCELLED_BOOKINGS = Table(
    "cancelled_bookings",
    StructType([*BOOKING_KEY_FIELDS, StructField("version_at", TimestampType())]),
    row_order=("enquiry_no",),
    is_appended=True,
    latest="version_at",
)
# Every streamed feed row that has a booking number. Booking versions are assembled from this table.
FEED_JOURNAL = Table(
    "feed_journal",
    schemas.MIXED_FEED,
    row_order=("enquiry_no",),
    by_key=True,
    is_appended=True,
)
COUNTRY_SNAPSHOT = Table(
    "fact_bookingcountries_snapshot",
    StructType([*SNAPSHOT_KEY_FIELDS, *SNAPSHOT_MEASURE_FIELDS]),
    period="snapshot_date",
    row_order=("rdm", "country_code"),
)
TAG_SNAPSHOT = Table(
    "fact_bookingcountries_snapshot_country_tag",
    StructType(
        [
            *SNAPSHOT_KEY_FIELDS,
            StructField("tag_name", StringType()),
            *SNAPSHOT_MEASURE_FIELDS,
        ]
    ),
    period="snapshot_date",
    row_order=("rdm", "country_code", "tag_name"),
)
QUARANTINE = Table(
    "quarantine",
    StructType(
        [
            StructField("feed", StringType()),
            StructField("row_seq", LongType()),
            *BOOKING_KEY_FIELDS,
            StructField("modified_at", TimestampType()),
            StructField("reason", StringType()),
        ]
    ),
    row_order=("modified_at",),
    is_appended=True,
)
# Source rows that failed type conversion, with their values stored as strings.
RAW_QUARANTINE = Table(
    "raw_quarantine",
    StructType(
        [
            *schemas.RAW_FEED_ROWS,
            StructField("modified_at", TimestampType()),
            StructField("reason", StringType()),
        ]
    ),
    row_order=("modified_at",),
    is_appended=True,
)
RUNS = Table("run_log", schemas.RUN_LOG, row_order=("seq_no",), is_appended=True)
# The status of each date in a snapshot table: 'filled', 'empty' (built with no rows) or 'expired'.
SNAPSHOT_STATUS = StructType(
    [
        *SNAPSHOT_KEY_FIELDS[:2],
        StructField("status", StringType()),
        StructField("logged_at", TimestampType()),
    ]
)
SNAPSHOT_LOGS = {
    table: Table(
        f"snapshot_log/{table.name}",
        SNAPSHOT_STATUS,
        row_order=("snapshot_date",),
        is_appended=True,
        latest="logged_at",
    )
    for table in (COUNTRY_SNAPSHOT, TAG_SNAPSHOT)
}
# Both snapshot tables are written concurrently. Neither may mistake the other log's compaction for an interrupted one.
SNAPSHOT_LOG_LOCK = threading.RLock()
APPENDED_TABLES = (
    RUNS,
    QUARANTINE,
    RAW_QUARANTINE,
    CANCELLED_BOOKINGS,
    FEED_JOURNAL,
    *SNAPSHOT_LOGS.values(),
)
# The tables whose new rows are staged before they are published.
STAGED_TABLES = (COUNTRY_FACTS, TAG_FACTS, BOOKING_STATE, *APPENDED_TABLES)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory from ``spark.checkpoint.dir``, setting it on the context if needed.

    Only a local session may omit the setting, in which case it uses a temporary directory. On a cluster,
    checkpoints on local disk would be lost if the node failed.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="forwardbook-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_output_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs called without an output path."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item and return the results, running the Spark jobs concurrently to use idle cores.

    Waits for every call to finish, even if one fails.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def folder_pattern(
    store: str,
    table: Table,
    tenants: Collection[str] | None = None,
    *values: Collection | None,
) -> str:
    """Build a glob for a table's partitions, restricted where possible to ``tenants`` and each level's ``values``."""
    pattern = f"{store}/{table.name}/tenant_id="
    # Spark escapes special characters in directory names, so such tenants must be filtered after listing.
    is_glob_safe = tenants and all(
        re.fullmatch(r"[A-Za-z0-9_-]+", tenant) for tenant in tenants
    )
    pattern += "{" + ",".join(sorted(tenants)) + "}" if is_glob_safe else "*"
    for level, allowed in zip(table.levels, [*values, None, None]):
        name, wildcard = PERIOD_FOLDERS[level]
        pattern += f"/{name}=" + (
            wildcard
            if allowed is None
            else "{" + ",".join(sorted(set(map(str, allowed)))) + "}"
        )
    return pattern


def loose_file_pattern(
    store: str, table: Table, tenants: Collection[str] | None, months: Collection | None
) -> str:
    """Build a glob for fact files that were written directly to month directories, without key range partitioning."""
    return folder_pattern(store, table, tenants, months).rpartition("/")[0] + "/[^_.K]*"


def partition_values_by_level(
    partitions: Collection[Partition], table: Table
) -> list[set]:
    """Return the distinct values of each partition column in ``partitions``, starting with the tenant."""
    return [
        {partition[level] for partition in partitions}
        for level in range(len(table.folders))
    ]


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> Sequence:
    """Return the ``FileStatus`` of each file or directory that matches a pattern."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return fs.globStatus(path) or []


def parse_partition_path(partition_dir: str, table: Table) -> Partition:
    """Parse partition values from a directory path. An invalid date such as 2025-02-30 raises ``ValueError``."""
    tenant, *values = (
        unquote(name.partition("=")[2])
        for name in partition_dir.split("/")[-len(table.folders) :]
    )
    if table.period == "snapshot_date":
        values[0] = date.fromisoformat(values[0])
    return "" if tenant == EMPTY_FOLDER_VALUE else tenant, *values


def list_partitions(
    spark: SparkSession,
    store: str,
    table: Table,
    tenants: Collection[str] | None = None,
    periods: Collection | None = None,
) -> dict[Partition, str]:
    """Map each partition of a table to its directory, without listing or opening any data files."""
    partition_dirs = {}
    for entry in glob(spark, folder_pattern(store, table, tenants, periods)):
        partition_dir = entry.getPath().toString()
        with suppress(ValueError):
            partition = parse_partition_path(partition_dir, table)
            if (tenants is None or partition[0] in tenants) and entry.isDirectory():
                partition_dirs[partition] = partition_dir
    return partition_dirs


def is_in_partitions(partitions: Collection[Partition], table: Table) -> Column:
    """Build a predicate for rows in ``partitions``. Spark uses it to prune partitions before opening any files."""
    if not partitions:
        return lit(False)
    # Hex encoding makes any tenant ID a safe SQL literal. Spark receives the list in one call and builds a hash set.
    literals = ",".join(
        f"'{'/'.join(map(str, partition)).encode().hex().upper()}'"
        for partition in partitions
    )
    return expr(
        f"hex(concat_ws('/', tenant_id, {', '.join(table.levels) or 'NULL'})) IN ({literals})"
    )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing at two tasks per core. Spark's default of one per directory costs far more."""
    with LISTING_LOCK:
        previous_limit = spark.conf.get(LISTING_TASKS)
        spark.conf.set(
            LISTING_TASKS,
            min(int(previous_limit), 2 * spark.sparkContext.defaultParallelism),
        )
        try:
            yield
        finally:
            spark.conf.set(LISTING_TASKS, previous_limit)


def scan_table(
    spark: SparkSession,
    store: str,
    table: Table,
    pattern: str,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read the table's directories or files that match a glob, including the partition columns."""
    data_fields = [field for field in table.schema if field.name != table.period]
    schema = StructType(
        [*data_fields, *(StructField(name, StringType()) for name in table.folders[1:])]
    )
    try:
        options = {
            "basePath": f"{store}/{table.name}",
            "ignoreCorruptFiles": skip_unreadable,
        }
        with few_listing_tasks(spark):
            df = spark.read.schema(schema).options(**options).parquet(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in table.schema
        ]
        return table.with_levels(
            spark.range(0).select(*null_columns).filter(lit(False))
        )

    if skip_unreadable:
        relative_path = substring_index("_metadata.file_path", f"/{table.name}/", -1)
        input_files = {
            file.rpartition(f"/{table.name}/")[2] for file in df.inputFiles()
        }
        for file in sorted(
            input_files
            - {row[0] for row in df.select(relative_path).distinct().collect()}
        ):
            logger.warning(
                "Skipping file %s of table %s, which has no readable rows",
                file,
                table.name,
            )
    df = df.withColumnsRenamed(dict(zip(table.folders[1:], table.levels)))
    # Spark reads an empty partition value back as null.
    df = df.withColumn("tenant_id", coalesce("tenant_id", lit("")))
    if table.period:
        period = col(table.period).try_cast(table.schema[table.period].dataType)
        df = df.filter(period.isNotNull()).withColumn(table.period, period)
    return df


def read_table(
    spark: SparkSession,
    store: str,
    table: Table,
    tenants: Collection[str] | None = None,
    periods: Collection | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read the current contents of a stored table.

    A missing table reads as empty. Paths outside the partition layout and expired snapshot dates are ignored, and
    columns missing from older files read as null. ``tenants`` and ``periods`` (booking months or snapshot dates)
    restrict which directories are listed. Files for dates that no tenant retains are not listed either.

    An unreadable file fails the read, because skipping it would understate totals. With
    ``skip_unreadable`` it is skipped with a warning. Never write back data that was read this way.
    """
    active_df, expired_partitions = None, []
    if table in SNAPSHOT_LOGS and periods is not None:
        statuses = read_snapshot_statuses(spark, store, table, tenants, periods)
        expired_partitions = [
            partition for partition, status in statuses.items() if status == "expired"
        ]
    elif table in SNAPSHOT_LOGS and has_partitions(spark, store, SNAPSHOT_LOGS[table]):
        # Tenants expire a date at different times. The join skips those directories by dynamic partition pruning.
        active_df = snapshot_log(spark, store, table, tenants).filter(
            col("status") == "filled"
        )
        periods = dict(active_df.groupBy("snapshot_date").count().collect())
        active_df = (
            broadcast(active_df)
            if sum(periods.values()) <= BROADCAST_ROW_LIMIT
            else active_df
        )

    df = scan_table(
        spark,
        store,
        table,
        folder_pattern(store, table, tenants, periods),
        skip_unreadable,
    )
    if (
        table.period
        and table.by_key
        and glob(spark, file_glob := loose_file_pattern(store, table, tenants, periods))
    ):
        df = df.unionByName(scan_table(spark, store, table, file_glob, skip_unreadable))
    if tenants is not None:
        df = df.filter(col("tenant_id").isin(*tenants))
    if active_df is not None:
        df = df.join(active_df, ["tenant_id", "snapshot_date"], "left_semi")
    return df.filter(~is_in_partitions(expired_partitions, table)).select(
        *table.columns
    )


def read_partitions(
    spark: SparkSession, store: str, table: Table, partitions: Collection[Partition]
) -> DataFrame:
    """Read only the given partitions of a table."""
    df = scan_table(
        spark,
        store,
        table,
        folder_pattern(store, table, *partition_values_by_level(partitions, table)),
    )
    return df.filter(is_in_partitions(partitions, table)).select(*table.columns)


def has_partitions(spark: SparkSession, store: str, table: Table) -> bool:
    """Return whether a table has any partitions."""
    return bool(glob(spark, folder_pattern(store, table)))


def snapshot_log(
    spark: SparkSession,
    store: str,
    table: Table,
    tenants: Collection[str] | None = None,
) -> DataFrame:
    """Return the latest logged ``status`` for each tenant and date of a snapshot table."""
    log_table = SNAPSHOT_LOGS[table]
    return log_table.current_rows(read_table(spark, store, log_table, tenants)).drop(
        "logged_at"
    )


def log_snapshot_dates(
    spark: SparkSession, store: str, table: Table, statuses: Mapping[Partition, str]
) -> None:
    """Append the status of each given tenant and date to a snapshot table's log."""
    if not statuses:
        return
    tenants, dates = zip(*statuses)
    entries = pa.table(
        {
            "tenant_id": tenants,
            "snapshot_date": dates,
            "status": list(statuses.values()),
        }
    )
    log_df = spark.createDataFrame(entries).withColumn("logged_at", current_timestamp())
    with SNAPSHOT_LOG_LOCK:
        append_rows(
            log_df, store, SNAPSHOT_LOGS[table], {(tenant,) for tenant in tenants}
        )


def init_snapshot_log(spark: SparkSession, store: str, table: Table) -> None:
    """Backfill the log with a snapshot table's existing dates before its first change, so they stay readable."""
    with SNAPSHOT_LOG_LOCK:
        recover_interrupted_writes(spark, store, touching=SNAPSHOT_LOGS[table])
    if not has_partitions(spark, store, SNAPSHOT_LOGS[table]):
        log_snapshot_dates(
            spark,
            store,
            table,
            dict.fromkeys(list_partitions(spark, store, table), "filled"),
        )


def read_snapshot_statuses(
    spark: SparkSession,
    store: str,
    table: Table,
    tenants: Collection[str] | None = None,
    dates: Collection[date] | None = None,
) -> dict[Partition, str]:
    """Return the status per tenant and date for the given ``dates``, or for all unexpired dates by default."""
    predicate = (
        col("status") != "expired"
        if dates is None
        else col("snapshot_date").isin(*dates)
    )
    if not has_partitions(spark, store, SNAPSHOT_LOGS[table]):
        return dict.fromkeys(
            list_partitions(spark, store, table, tenants, dates), "filled"
        )
    return {
        row[:2]: row.status
        for row in snapshot_log(spark, store, table, tenants)
        .filter(predicate)
        .collect()
    }


def get_built_snapshot_partitions(
    spark: SparkSession,
    store: str,
    table: Table,
    tenants: Collection[str] | None = None,
    dates: Collection[date] | None = None,
) -> dict[Partition, bool]:
    """Map each built, unexpired partition of a snapshot table to whether it has rows."""
    statuses = read_snapshot_statuses(spark, store, table, tenants, dates)
    partition_dirs = list_partitions(
        spark, store, table, tenants, {day for _, day in statuses}
    )
    non_empty = {key: True for key in partition_dirs if statuses.get(key) == "filled"}
    return non_empty | {
        key: False for key, status in statuses.items() if status == "empty"
    }


def write_partitions(rows: DataFrame, store: str, table: Table, mode: str) -> None:
    """Sort already repartitioned rows within each task, then append to or overwrite their table partitions."""
    options = {"partitionOverwriteMode": "dynamic", "compression": "snappy"}
    if table.row_order[:1] == ("enquiry_no",):
        # Snappy cannot compress the hashes that make up most of the state. These tables have no external readers.
        options |= {
            "parquet.page.row.count.limit": LOOKUP_PAGE_ROWS,
            "compression": "zstd",
        }
    (
        rows.sortWithinPartitions(*table.folders, *table.row_order)
        .write.mode(mode)
        .options(**options)
        .partitionBy(*table.folders)
        .parquet(f"{store}/{table.name}")
    )


def replace_partitions(
    rows: DataFrame,
    partitions: Collection[Partition],
    store: str,
    table: Table,
    row_counts: Mapping[Partition, int] | None = None,
    are_spread: bool = False,
) -> Mapping[Partition, int]:
    """Overwrite ``partitions`` with ``rows`` and return the number of rows written per partition.

    Any partition that receives rows is overwritten, those in ``partitions`` that receive none are truncated, and
    all others are left untouched. Snapshot dates are logged as built, even when they are empty.

    Without ``row_counts``, ``rows`` is evaluated an extra time to count it, so it should be checkpointed.
    Set ``are_spread`` to skip the shuffle when ``rows`` is already repartitioned by the partition columns.
    """
    spark = rows.sparkSession
    cores = rows.sparkSession.sparkContext.defaultParallelism
    rows = table.in_folders(rows)
    if row_counts is None:
        row_counts = {
            row[:-1]: row[-1] for row in rows.groupBy(*table.folders).count().collect()
        }
    if table in SNAPSHOT_LOGS:
        init_snapshot_log(spark, store, table)

    # Dynamic overwrite skips partitions with no new rows. Truncate them first so that no row is ever in two places.
    if to_truncate := set(partitions) - row_counts.keys():
        existing = list_partitions(
            spark, store, table, *partition_values_by_level(to_truncate, table)[:2]
        )
        empty_df = rows.drop(*table.folders).limit(0)
        paths = [existing[key] for key in to_truncate & existing.keys()]
        run_concurrently(
            spark, lambda path: empty_df.write.mode("overwrite").parquet(path), paths
        )

    if total_rows := sum(row_counts.values()):
        if table.is_appended:
            rows = rows.repartitionByRange(
                math.ceil(total_rows / COMPACT_FILE_ROWS),
                *table.folders,
                *table.row_order,
            )
        elif not are_spread and total_rows <= SMALL_WRITE_ROWS:
            rows = rows.repartition(min(len(row_counts), cores), *table.folders)
        elif not are_spread:
            # Rebalancing splits a large tenant's partitions across as many tasks and files as needed.
            rows = rows.hint("rebalance", *table.folders)
        write_partitions(rows, store, table, "overwrite")
    if table in SNAPSHOT_LOGS:
        log_snapshot_dates(
            spark,
            store,
            table,
            dict.fromkeys(to_truncate, "empty") | dict.fromkeys(row_counts, "filled"),
        )
    return row_counts


def require_key_ranges(
    spark: SparkSession, store: str, table: Table, partitions: Collection[Partition]
) -> None:
    """Raise if existing data is not partitioned by key range, as it would be missed and remain beside the new rows."""
    tenants, *values = partition_values_by_level(partitions, table)
    if table.period:
        pattern = loose_file_pattern(store, table, tenants, values[0])
    else:
        pattern = (
            folder_pattern(store, table, tenants).rpartition("/")[0] + "/BookingMonth=*"
        )
    if table.by_key and partitions and (matches := glob(spark, pattern)):
        raise ValueError(
            f"{matches[0].getPath().toString()} lies in no key range. Load the feeds into new tables"
        )


def replace_partitions_staged(
    spark: SparkSession,
    store: str,
    replacements: Mapping[Table, tuple[DataFrame, Collection[Partition]]],
) -> None:
    """Overwrite partitions of several tables through a staging directory, so that an interruption loses no data.

    New rows are often derived from the files they replace, so they are all staged in the store first, in a single
    job that evaluates them once. They are then published from staging, with the booking state last. If publishing
    is interrupted, ``recover_interrupted_writes`` completes it.
    """
    targets = [
        (table.name, key[0], key[1:])
        for table, (_, partitions) in replacements.items()
        for key in partitions
    ]
    fields = {
        "target": pa.string(),
        "tenant_id": pa.string(),
        "place": pa.list_(pa.string()),
    }
    entries = pa.array(targets, pa.struct(fields))
    manifest_df = spark.createDataFrame(pa.Table.from_struct_array(entries)).coalesce(1)
    dfs = [manifest_df.withColumn("part", lit("manifest"))]
    for table, (df, partitions) in replacements.items():
        require_key_ranges(spark, store, table, partitions)
        columns = [col(field.name).cast(field.dataType) for field in table.schema]
        partition_values = array(*table.levels).cast("array<string>").alias("place")
        dfs.append(
            table.with_levels(df).select(
                *columns, partition_values, lit(table.name).alias("part")
            )
        )

    staged_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    with staged_write(
        spark, store, {table: keys for table, (_, keys) in replacements.items()}
    ) as staging_dir:
        staged_df.write.partitionBy("part").parquet(staging_dir, compression="zstd")


def list_tenant_paths(spark: SparkSession, store: str, table: Table) -> dict:
    """Map each tenant to its directory in a table, regardless of the directory's contents."""
    paths = [
        entry.getPath() for entry in glob(spark, f"{store}/{table.name}/tenant_id=*")
    ]
    return {
        parse_partition_path(path.getName(), Table(table.name, table.schema))[0]: path
        for path in paths
    }


def insert_new_tenants_staged(
    spark: SparkSession, store: str, inserts: Mapping[Table, DataFrame], num_tasks: int
) -> None:
    """Insert rows for tenants with no directory in these tables yet, as safely as ``replace_partitions_staged``.

    With no files to replace, rows are written only once, using ``num_tasks`` tasks per table. They are staged in their
    final layout, with one file per partition, and published by moving each tenant's directory into its table.
    """
    with staged_write(spark, store, dict.fromkeys(inserts, ())) as staging_dir:

        def stage_table(table: Table) -> None:
            df = table.in_folders(inserts[table].to(table.schema)).repartition(
                num_tasks, *table.folders
            )
            write_partitions(df, f"{staging_dir}/{LAID_OUT}", table, "errorifexists")

        run_concurrently(spark, stage_table, inserts)


@contextmanager
def staged_write(
    spark: SparkSession, store: str, partitions: Mapping[Table, Collection[Partition]]
) -> Iterator[str]:
    """Yield a new staging directory. On success, publish its contents and delete it."""
    staging_dir = f"{store}/_staged/{uuid.uuid4().hex}"
    fs, staging_path = resolve_hadoop_path(spark, staging_dir)
    yield staging_dir
    fs.createNewFile(staging_path.suffix("/_READY"))
    publish_staged(spark, store, staging_dir, partitions)
    # Delete the marker first so that a partially deleted staging directory is never republished.
    fs.delete(staging_path.suffix("/_READY"), False)
    fs.delete(staging_path, True)


def move_tenants(
    spark: SparkSession,
    source: str,
    store: str,
    table: Table,
    tenants: Collection[str] | None,
) -> None:
    """Move tenant directories from a staged table into the store, optionally only for ``tenants``."""
    fs, target = resolve_hadoop_path(spark, f"{store}/{table.name}")
    existing_tenants = list_tenant_paths(spark, store, table)
    for tenant, tenant_path in list_tenant_paths(spark, source, table).items():
        if tenants is not None and tenant not in tenants:
            continue
        if tenant in existing_tenants:
            # A move was interrupted on a file system that renames by copying. Write the remaining partitions.
            replace_partitions(
                read_table(spark, source, table, [tenant]), [], store, table
            )
        elif not (
            fs.mkdirs(target)
            and fs.rename(tenant_path, target.suffix(f"/{tenant_path.getName()}"))
        ):
            raise OSError(
                f"Cannot move {tenant_path.toString()} into {target.toString()}"
            )


def publish_staged(
    spark: SparkSession,
    store: str,
    staging_dir: str,
    partitions: Mapping[Table, Collection[Partition]],
    tenants: Collection[str] | None = None,
) -> None:
    """Publish staged rows to their target tables, optionally only for ``tenants``. This is idempotent."""
    if has_final_layout(spark, staging_dir):
        for table in sorted(partitions, key=lambda table: table == BOOKING_STATE):
            move_tenants(spark, f"{staging_dir}/{LAID_OUT}", store, table, tenants)
        return
    in_scope = lit(True) if tenants is None else col("tenant_id").isin(*tenants)
    keys = (
        spark.read.schema("tenant_id string, place array<string>, part string")
        .parquet(staging_dir)
        .filter(in_scope)
    )
    staged_counts = keys.groupBy("part", "tenant_id", "place").count().collect()

    def publish_table(table: Table) -> None:
        df = spark.read.schema(
            StructType([*table.schema, keys.schema["part"]])
        ).parquet(staging_dir)
        df = df.filter(in_scope & (col("part") == table.name))
        row_counts = {
            (tenant, *values): count
            for part, tenant, values, count in staged_counts
            if part == table.name
        }
        replace_partitions(df, partitions[table], store, table, row_counts)

    run_concurrently(
        spark, publish_table, [table for table in partitions if table != BOOKING_STATE]
    )
    if BOOKING_STATE in partitions:
        publish_table(BOOKING_STATE)


def has_final_layout(spark: SparkSession, staging_dir: str) -> bool:
    """Return whether a staging directory holds tables in their final layout."""
    fs, tables_path = resolve_hadoop_path(spark, f"{staging_dir}/{LAID_OUT}")
    return fs.exists(tables_path)


def list_staged_partitions(spark: SparkSession, staging_dir: str) -> list[Row]:
    """List each staged partition's ``tenant_id``, partition values (``place``) and ``target`` table, if it has one."""
    if has_final_layout(spark, staging_dir):
        tenants = {
            table.name: list_tenant_paths(spark, f"{staging_dir}/{LAID_OUT}", table)
            for table in STAGED_TABLES
        }
        return [
            Row(target=name, tenant_id=tenant, place=[])
            for name in tenants
            for tenant in tenants[name]
        ]
    staged_df = spark.read.schema(
        "target string, tenant_id string, place array<string>"
    ).parquet(staging_dir)
    return staged_df.select("target", "tenant_id", "place").distinct().collect()


def recover_interrupted_writes(
    spark: SparkSession,
    store: str,
    tenants: Collection[str] | None = None,
    tables: Sequence[Table] = STAGED_TABLES,
    touching: Table | None = None,
) -> None:
    """Publish data staged by interrupted jobs, optionally only for ``tenants``. Call this before a read-modify-write.

    Tenants are recovered independently, so one with unwritable directories does not block the others. Pass
    ``touching`` to recover only the writes that involve that table. The staging directory belongs to another run,
    so it is marked as done and left for the store's owner to delete.
    """
    fs, pattern = resolve_hadoop_path(spark, f"{store}/_staged/*/_READY")
    for staging_path in [
        entry.getPath().getParent() for entry in fs.globStatus(pattern) or []
    ]:
        if fs.exists(staging_path.suffix("/_DONE")):
            continue
        staged = list_staged_partitions(spark, staging_path.toString())
        targets = {row.target for row in staged if row.target}
        if not targets <= {table.name for table in tables} or (
            touching and touching.name not in targets
        ):
            continue
        markers = {
            row.tenant_id: f"/_DONE_{row.tenant_id.encode().hex()}" for row in staged
        }
        pending = {
            tenant
            for tenant, marker in markers.items()
            if not fs.exists(staging_path.suffix(marker))
        }
        to_recover = pending if tenants is None else pending & set(tenants)
        if to_recover:
            logger.warning(
                "Finishing an interrupted write for tenants %s", sorted(to_recover)
            )
            selected = [
                (row.target, (row.tenant_id, *row.place))
                for row in staged
                if row.tenant_id in to_recover
            ]
            partitions = {
                table: [key for target, key in selected if target == table.name]
                for table in tables
            }
            publish_staged(
                spark, store, staging_path.toString(), partitions, to_recover
            )
        for marker in (
            ["/_DONE"]
            if to_recover == pending
            else [markers[tenant] for tenant in to_recover]
        ):
            fs.createNewFile(staging_path.suffix(marker))


def count_files(
    spark: SparkSession,
    store: str,
    table: Table,
    partitions: Collection[Partition] | None = None,
) -> dict[Partition, Counter]:
    """Count the 'small' and 'large' data files per partition of a table, optionally only for ``partitions``."""
    pattern = folder_pattern(
        store,
        table,
        *([] if partitions is None else partition_values_by_level(partitions, table)),
    )
    counts = {}
    for entry in glob(spark, f"{pattern}/[^_.]*"):
        partition = parse_partition_path(
            entry.getPath().toString().rpartition("/")[0], table
        )
        if partitions is None or partition in partitions:
            counts.setdefault(partition, Counter())[
                "small" if entry.getLen() < SMALL_FILE_BYTES else "large"
            ] += 1
    return counts


def compact_partitions(
    spark: SparkSession, store: str, partitions: Mapping[Table, Collection[Partition]]
) -> None:
    """Rewrite partitions of appended tables into as few sorted files as needed, dropping superseded rows."""
    replacements = {
        table: (
            table.current_rows(read_partitions(spark, store, table, table_partitions)),
            table_partitions,
        )
        for table, table_partitions in partitions.items()
        if table_partitions
    }
    if replacements:
        replace_partitions_staged(spark, store, replacements)


def append_rows(
    rows: DataFrame,
    store: str,
    table: Table,
    partitions: Collection[Partition],
    are_spread: bool = False,
) -> None:
    """Append rows to the given ``partitions`` of a table, then compact any that have too many small files.

    Set ``are_spread`` to skip the shuffle when ``rows`` is already repartitioned by the partition columns.
    """
    spark = rows.sparkSession
    # Recover any interrupted compaction first, as publishing it later would drop these rows.
    recover_interrupted_writes(
        spark, store, {partition[0] for partition in partitions}, touching=table
    )
    rows = table.in_folders(rows)
    write_partitions(
        rows if are_spread else rows.hint("rebalance", *table.folders),
        store,
        table,
        "append",
    )
    file_counts = count_files(spark, store, table, partitions)
    to_compact = [
        key
        for key, counts in file_counts.items()
        if counts["small"] > counts["large"] + SPARE_FILES
    ]
    compact_partitions(spark, store, {table: to_compact})


def compact_store(
    spark: SparkSession, store: str, tenants: Collection[str] | None = None
) -> DataFrame:
    """Compact every appended table and return ``files_before`` and ``files_after`` per table and tenant.

    The run log, quarantine tables and journal keep every row. Cancellations and snapshot logs are deduplicated to the
    latest row per booking or snapshot date. Fact, state and snapshot tables are not rewritten. Missing tables are
    skipped, and an interrupted compaction is recovered by the next job that needs its tables.
    """
    recover_interrupted_writes(spark, store, tenants)
    before = {table: count_files(spark, store, table) for table in APPENDED_TABLES}
    targets = {
        table: {key for key in keys if tenants is None or key[0] in tenants}
        for table, keys in before.items()
    }
    compact_partitions(spark, store, targets)
    file_counts = [
        (table.name, partition[0], before[table][partition].total(), after.total())
        for table, partitions in targets.items()
        for partition, after in count_files(spark, store, table, partitions).items()
    ]
    return (
        spark.createDataFrame(
            file_counts, "table_name string, tenant_id string, before long, after long"
        )
        .groupBy("table_name", "tenant_id")
        .agg(F.sum("before").alias("files_before"), F.sum("after").alias("files_after"))
    )


def list_bucketed_copies(spark: SparkSession, store: str) -> dict[str, bool]:
    """Map the directory of each bucketed copy of the fact tables to whether it is complete, oldest first."""
    fs, pattern = resolve_hadoop_path(spark, f"{store}/{BUCKETED_FACTS}/{'[0-9]' * 8}")
    paths = [entry.getPath() for entry in fs.globStatus(pattern) or []]
    return dict(
        sorted((path.toString(), fs.exists(path.suffix("/_READY"))) for path in paths)
    )


def find_obsolete_paths(spark: SparkSession, store: str) -> DataFrame:
    """Return the ``path`` of each directory that no job will read again, for the store's owner to clean up.

    These are expired snapshot partitions, all bucketed copies except the latest complete one, and staging directories
    of interrupted jobs that are not awaiting publication. Call this only while no job is writing.
    """
    fs, pattern = resolve_hadoop_path(spark, f"{store}/_staged/*")
    paths = [
        staging_path.toString()
        for staging_path in [entry.getPath() for entry in fs.globStatus(pattern) or []]
        if fs.exists(staging_path.suffix("/_DONE"))
        or not fs.exists(staging_path.suffix("/_READY"))
    ]
    copies = list_bucketed_copies(spark, store)
    paths += (
        copies.keys()
        - [path for path, is_complete in copies.items() if is_complete][-1:]
    )
    for table in SNAPSHOT_LOGS:
        partition_dirs = list_partitions(spark, store, table)
        statuses = read_snapshot_statuses(
            spark, store, table, dates={day for _, day in partition_dirs}
        )
        paths += [
            path
            for key, path in partition_dirs.items()
            if statuses.get(key) == "expired"
        ]
    return spark.createDataFrame([(path,) for path in sorted(paths)], "path string")
