"""Incremental extraction from tenant sources: watermarks, extracts and type casting of raw rows.

Each tenant has a *watermark* per process ('fact', 'snapshot' or 'recon'): the latest time that a successful
run recorded in the run log. An extract reads the rows modified at or after the watermark and lands them
unchanged, partitioned by tenant, as ``header_feed.parquet``, ``country_feed.parquet`` and ``tag_feed.parquet``.
A landing directory is therefore valid input for any job that reads a directory of feeds.

A source is queried with the watermark and a *mode*. In 'daily' mode it may omit updates that changed only
countries or tags, which are expensive for it to detect. In 'recon' mode it must return those too.
"""

import logging
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    current_timestamp,
    explode,
    get,
    lit,
    posexplode,
    struct,
    substring,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType

from forwardbook.functions.rules import is_valid_header
from forwardbook.schemas import (
    COUNTRY_COLUMNS,
    FEEDS,
    HEADER_COLUMNS,
    MONEY,
    RAW_FEED_ROWS,
    RUN_LOG,
    TAG_COLUMNS,
    TENANTS,
    VERSION_KEY,
)
from forwardbook.sources.store import (
    RAW_QUARANTINE,
    RUNS,
    append_rows,
    ensure_checkpoint_dir,
    recover_interrupted_writes,
    new_output_dir,
    read_table,
)

logger = logging.getLogger(__name__)

PROCESSES = ["fact", "snapshot", "recon"]
# Maps each extract mode to the process whose watermark it starts from.
MODE_PROCESSES = {"daily": "fact", "recon": "recon"}
# Default watermark for a tenant with no previous runs, so that its first run is a full load.
INITIAL_WATERMARK = datetime(1900, 1, 1, tzinfo=UTC)

# Supported database types and their JDBC drivers.
JDBC_DRIVERS = {
    "mssql": "com.microsoft.sqlserver.jdbc.SQLServerDriver",
    "postgres": "org.postgresql.Driver",
    "mariadb": "org.mariadb.jdbc.Driver",
}

# Valid formats for trimmed raw cells. A date may be followed by a time of day, which is ignored.
INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
MONEY_PATTERN = r"\A-?[0-9]{1,15}(\.[0-9]{1,4})?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( |\z)"


@dataclass(frozen=True)
class ConnectionConfig:
    """JDBC connection settings for one tenant's database.

    The database exposes the views ``<view_prefix>header_feed``, ``country_feed`` and ``tag_feed``. Each
    starts with the columns ``row_seq`` and ``modified_at``, followed by the feed's own columns in schema
    order, under any names. An additional column, ``extract_mode``, gives the mode in which a row is returned.
    A custom ``feed_query`` can call a table function instead, as in ``SELECT * FROM {view}({since}, {mode})``.
    ``options``, such as user and password, are passed to Spark's JDBC reader.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    view_prefix: str = ""
    parallel_reads: int = 8
    feed_query: str = (
        "SELECT * FROM {view} WHERE modified_at >= {since} AND extract_mode = {mode}"
    )


def get_watermarks(run_log: DataFrame, process: str) -> dict[str, datetime]:
    """Return the watermark of each tenant that has run ``process``, regardless of run log insertion order."""
    watermark_rows = (
        run_log.filter(col("process_name") == process)
        .groupBy("tenant_id")
        .agg(F.max("last_run_datetime").alias("mark"))
        .collect()
    )
    return {row.tenant_id: row.mark.astimezone(UTC) for row in watermark_rows}


def read_stored_watermarks(
    spark: SparkSession,
    store: str,
    process: str,
    tenant_ids: Collection[str] | None = None,
) -> dict[str, datetime]:
    """Recover interrupted writes and read the run log's watermarks. Intended for jobs about to write to the store."""
    recover_interrupted_writes(spark, store, tenant_ids, touching=RUNS)
    return get_watermarks(read_table(spark, store, RUNS, tenant_ids), process)


def is_pending(watermarks: Mapping[str, datetime]) -> Column:
    """Return a predicate matching feed rows modified at or after their tenant's watermark.

    The watermarks are inlined as literals instead of joined, so that predicate pushdown can skip all files
    and row groups that earlier runs have processed.
    """
    tenant = col("tenant_id")
    modified_at = col("modified_at")
    predicates = [
        (tenant == tenant_id) & (modified_at >= watermark)
        for tenant_id, watermark in watermarks.items()
    ]
    predicates.append(~tenant.isin(*watermarks) & (modified_at >= INITIAL_WATERMARK))
    # Combine the predicates pairwise to keep the expression tree shallow even with many tenants.
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]


def record_run(
    spark: SparkSession,
    store: str,
    process: str,
    tenant_ids: Collection[str],
    run_time: datetime,
) -> None:
    """Append a successful run to the store's run log, making ``run_time`` the tenants' next watermark."""
    if not tenant_ids:
        return

    recover_interrupted_writes(spark, store, touching=RUNS)
    last_seq_no = (
        read_table(spark, store, RUNS).agg(zeroifnull(F.max("seq_no"))).first()[0]
    )
    entries = (
        spark.range(1, numPartitions=1)
        .select(posexplode(lit(sorted(tenant_ids))).alias("position", "tenant_id"))
        .select(
            (col("position").cast("long") + last_seq_no + 1).alias("seq_no"),
            "tenant_id",
            lit(process).alias("process_name"),
            lit(run_time).alias("last_run_datetime"),
            current_timestamp().alias("updated_datetime"),
        )
    )
    append_rows(entries, store, RUNS, {(tenant,) for tenant in tenant_ids})


def record_load(
    store: str, process: str, headers: DataFrame, run_time: datetime
) -> None:
    """Record a run only for tenants with at least one valid row in the extracted ``headers``.

    A source that returns no rows, or only invalid ones, keeps its watermark, so the period is extracted again.
    """
    loaded_tenants = (
        headers.filter(is_valid_header()).select("tenant_id").distinct().collect()
    )
    record_run(
        headers.sparkSession,
        store,
        process,
        [row.tenant_id for row in loaded_tenants],
        run_time,
    )


def last_run_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark and run count for every known tenant and process, for monitoring lag."""
    tenants = spark.read.schema(TENANTS).parquet(f"{data_dir}/tenants.parquet")
    run_log = spark.read.schema(RUN_LOG).parquet(f"{data_dir}/run_log.parquet")

    run_stats = run_log.groupBy("tenant_id", "process_name").agg(
        F.max("last_run_datetime").alias("mark"), count("*").alias("runs")
    )
    return (
        tenants.select("tenant_id")
        .union(run_log.select("tenant_id"))
        .distinct()
        .withColumn("process_name", explode(lit(PROCESSES)))
        .join(run_stats, ["tenant_id", "process_name"], "left")
        .withColumns(
            {
                "mark": coalesce("mark", lit(INITIAL_WATERMARK)),
                "runs": zeroifnull("runs"),
            }
        )
    )


def select_tenants(
    tenants: DataFrame, tenant_id: str | None = None
) -> tuple[dict[str, str], dict[str, str]]:
    """Split the configured tenants, or only ``tenant_id``, by whether their database type is supported.

    Returns the ``db_type`` of each supported tenant and an error message for each unsupported one. Raises
    ``ValueError`` if ``tenant_id`` is not configured.
    """
    db_types = {row.tenant_id: row.db_type for row in tenants.collect()}
    if tenant_id is not None:
        if tenant_id not in db_types:
            raise ValueError(f"Unknown tenant {tenant_id!r}")
        db_types = {tenant_id: db_types[tenant_id]}

    supported = {
        tenant: db_type
        for tenant, db_type in db_types.items()
        if db_type in JDBC_DRIVERS
    }
    errors = {
        tenant: f"Source type {db_type!r} is not one of {', '.join(JDBC_DRIVERS)}"
        for tenant, db_type in db_types.items()
        if tenant not in supported
    }
    return supported, errors


def summarise_landing(
    landing_dir: str, tenants: DataFrame, failed_tenant_ids: Collection[str]
) -> DataFrame:
    """Return control totals for a whole landing directory per tenant and feed, with nulls for failed tenants."""
    header_df, country_df, tag_df = [
        tenants.sparkSession.read.schema(schema)
        .parquet(f"{landing_dir}/{feed}_feed.parquet")
        .fillna("", "tenant_id")
        .select(
            "tenant_id",
            lit(feed).alias("feed"),
            "enquiry_no",
            "booking_value",
            "modified_at",
        )
        for feed, schema in FEEDS.items()
    ]
    totals = (
        header_df.union(country_df)
        .union(tag_df)
        .groupBy("tenant_id", "feed")
        .agg(
            count("*").alias("row_count"),
            count_distinct("enquiry_no").alias("bookings"),
            F.sum("booking_value").alias("value_checksum"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )
    metric_columns = ["row_count", "bookings", "value_checksum"]
    succeeded = ~col("tenant_id").isin(*failed_tenant_ids)
    return (
        tenants.select("tenant_id", explode(lit(list(FEEDS))).alias("feed"))
        .join(totals, ["tenant_id", "feed"], "left")
        .select(
            "tenant_id",
            "feed",
            when(succeeded, "success").otherwise("failed").alias("status"),
            *[when(succeeded, zeroifnull(name)).alias(name) for name in metric_columns],
            when(succeeded, col("last_modified_at")).alias("last_modified_at"),
        )
    )


def read_changes(
    spark: SparkSession,
    data_dir: str,
    tenant_ids: Collection[str] | None,
    watermarks: Mapping[str, datetime],
    mode: str,
    until: datetime | None = None,
    narrow_daily: bool = False,
) -> list[DataFrame]:
    """Read the header, country and tag rows modified since each tenant's watermark from Parquet feeds.

    By default, every version is returned in either mode, as from a plain replica. ``narrow_daily`` emulates a source
    that detects daily changes from headers only: versions flagged ``children_only`` are excluded in 'daily' mode.
    """
    predicate = is_pending(watermarks)
    if tenant_ids is not None:
        predicate &= col("tenant_id").isin(*tenant_ids)
    if until is not None:
        predicate &= col("modified_at") < until
    feeds = [
        spark.read.schema(schema)
        .parquet(f"{data_dir}/{feed}_feed.parquet")
        .filter(predicate)
        for feed, schema in FEEDS.items()
    ]
    if mode == "daily" and narrow_daily:
        # A struct join key is null-safe, so null booking numbers match each other.
        version = struct(*VERSION_KEY).alias("version")
        excluded_versions = (
            feeds[0]
            .filter(col("children_only"))
            .select(*VERSION_KEY)
            .distinct()
            .select(version)
        )
        return [
            df.select("*", version)
            .join(excluded_versions, "version", "left_anti")
            .drop("version")
            for df in feeds
        ]
    return feeds


def extract_feeds(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    mode: str = "daily",
    narrow_daily: bool = False,
) -> DataFrame:
    """Land each configured tenant's changes from Parquet feeds, starting at its watermark for ``mode``.

    Invalid, duplicate and orphan rows are landed too, so versions stay complete. Rerunning the extract
    overwrites all landed data, including for tenants that now have no changes. Returns the control totals.
    """
    tenants = spark.read.schema(TENANTS).parquet(f"{data_dir}/tenants.parquet")
    run_log = spark.read.schema(RUN_LOG).parquet(f"{data_dir}/run_log.parquet")
    landing_dir = landing_dir or new_output_dir(spark, "landing")
    if landing_dir.rstrip("/") == data_dir.rstrip("/"):
        raise ValueError("The landing would overwrite the feeds that it is taken from")

    supported, errors = select_tenants(tenants)
    for tenant_id, error in errors.items():
        logger.error("Tenant %s is not extracted: %s", tenant_id, error)
    watermarks = get_watermarks(run_log, MODE_PROCESSES[mode])
    for feed, df in zip(
        FEEDS,
        read_changes(
            spark, data_dir, supported, watermarks, mode, narrow_daily=narrow_daily
        ),
    ):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("tenant_id")
            .parquet(f"{landing_dir}/{feed}_feed.parquet")
        )
    return summarise_landing(landing_dir, tenants, errors)


def recon_mode_extract(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Extract in both modes with ``narrow_daily`` enabled, and return the control totals.

    Each mode is landed in a subdirectory named after it. The totals show what only a reconciliation would extract.
    """
    landing_dir = landing_dir or new_output_dir(spark, "landing")
    daily_totals, recon_totals = [
        extract_feeds(
            spark, data_dir, f"{landing_dir}/{mode}", mode, narrow_daily=True
        ).select(
            "tenant_id",
            lit(mode).alias("mode"),
            "feed",
            "status",
            "row_count",
            "bookings",
            "value_checksum",
        )
        for mode in MODE_PROCESSES
    ]
    return daily_totals.union(recon_totals)


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to the given ``types``, and count each row's failed casts in ``bad_cells``.

    Invalid and blank values become null. String columns are left unchanged, and money is rounded to cents.
    """
    casts = {}
    for name, target_type in types.items():
        source_type = df.schema[name].dataType
        text = trim(name)
        if source_type == target_type:
            continue
        if source_type != StringType() or target_type not in (
            LongType(),
            MONEY,
            DateType(),
        ):
            casts[name] = col(name).try_cast(target_type)
        elif target_type == LongType():
            casts[name] = when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))
        elif target_type == MONEY:
            casts[name] = when(
                text.rlike(MONEY_PATTERN),
                F.round(text.try_cast(DecimalType(19, 4)), 2).cast(MONEY),
            )
        else:
            casts[name] = when(
                text.rlike(DATE_PATTERN), substring(text, 1, 10).try_cast("date")
            )
    non_blank = sum(
        (when(trim(col(name).cast("string")) != "", 1).otherwise(0) for name in casts),
        lit(0),
    )
    parsed = sum((col(name).isNotNull().cast("int") for name in casts), lit(0))
    return df.withColumns({**casts, "bad_cells": non_blank}).withColumn(
        "bad_cells", col("bad_cells") - parsed
    )


def conform_source_rows(
    df: DataFrame, feed: str, tenant_id: str
) -> tuple[DataFrame, DataFrame]:
    """Rename and cast the columns of a database result set to the feed schema, matching by position.

    Returns the conformed rows and, separately, the rows with a failed cast, for the raw quarantine. An
    invalid value is therefore never mistaken for a null, and never fails the tenant's extract.
    """
    types = {
        column.name: column.dataType
        for column in FEEDS[feed]
        if column.name != "tenant_id"
    }
    if len(df.columns) < len(types):
        raise ValueError(
            f"The {feed} feed has {len(df.columns)} columns, but needs {len(types)}"
        )
    renamed_df = df.select(
        *[df[position].alias(name) for position, name in enumerate(types)]
    ).withColumns(
        {
            "tenant_id": lit(tenant_id),
            "modified_at": concat(col("modified_at").cast("string"), lit("Z")),
            "cells": array(
                *[
                    col(name).cast("string")
                    for name in types
                    if name not in ("row_seq", "modified_at")
                ]
            ),
        }
    )
    typed_df = cast_columns(renamed_df, types).withColumns(
        {"feed": lit(feed), "reason": lit("bad_cells")}
    )
    return (
        typed_df.filter(col("bad_cells") == 0).select(*FEEDS[feed].fieldNames()),
        typed_df.filter(col("bad_cells") > 0).select(*RAW_QUARANTINE.columns),
    )


def land_database(
    spark: SparkSession,
    tenant_id: str,
    db_type: str,
    connection: ConnectionConfig,
    since: datetime,
    mode: str,
    until: datetime,
    landing_dir: str,
) -> None:
    """Land the rows modified in one tenant's database from ``since`` (inclusive) to ``until`` (exclusive).

    The upper bound keeps the three reads consistent: a booking saved while they run is excluded from all
    of them. Both bounds are pushed down to the database, and each feed is read over parallel connections,
    partitioned by ``row_seq``. Sources store ``modified_at`` in UTC, without a time zone. Rows that fail
    casting are written separately to ``raw_quarantine``.
    """
    ensure_checkpoint_dir(spark)
    options = {
        "url": connection.url,
        "driver": JDBC_DRIVERS[db_type],
        "fetchsize": "10000",
        "preferTimestampNTZ": "true",
        **connection.options,
    }
    # {ts '...'} is the JDBC escape syntax for timestamps, which every driver translates to its dialect.
    start, end = (
        f"{{ts '{bound.astimezone(UTC):%Y-%m-%d %H:%M:%S.%f}'}}"
        for bound in (since, until)
    )

    for feed, schema in FEEDS.items():
        view = f"{connection.view_prefix}{feed}_feed"
        source_query = connection.feed_query.format(
            view=view, since=start, mode=f"'{mode}'"
        )
        changes_sql = f"({source_query}) offered WHERE modified_at < {end}"
        first_seq, last_seq = (
            spark.read.format("jdbc")
            .options(
                **options,
                query=f"SELECT MIN(row_seq) AS first_seq, MAX(row_seq) AS last_seq FROM {changes_sql}",
            )
            .load()
            .first()
        )
        source_df = (
            spark.read.format("jdbc")
            .options(
                **options,
                dbtable=f"(SELECT * FROM {changes_sql}) changes",
                partitionColumn="row_seq",
            )
            .options(
                lowerBound=first_seq or 0,
                upperBound=last_seq or 0,
                numPartitions=connection.parallel_reads,
            )
            .load()
            .checkpoint()
        )
        valid_df, quarantined_df = conform_source_rows(source_df, feed, tenant_id)
        for output_df, name, partition_columns in [
            (valid_df, f"{feed}_feed.parquet", ["tenant_id"]),
            (quarantined_df, RAW_QUARANTINE.name, ["tenant_id", "feed"]),
        ]:
            (
                output_df.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*partition_columns)
                .parquet(f"{landing_dir}/{name}")
            )


def land_databases(
    spark: SparkSession,
    db_types: Mapping[str, str],
    connections: Mapping[str, ConnectionConfig],
    watermarks: Mapping[str, datetime],
    mode: str,
    until: datetime,
    concurrent_tenants: int = 8,
) -> tuple[str, dict[str, str]]:
    """Extract changes from several tenants' databases concurrently into a new landing directory.

    Returns the directory and an error message per failed tenant. A failed tenant does not affect the others,
    but may have landed some of its feeds, so it must be excluded from the load.
    """
    landing_dir = new_output_dir(spark, "landing")
    errors = {
        tenant: "No connection is configured"
        for tenant in db_types
        if tenant not in connections
    }
    with ThreadPoolExecutor(concurrent_tenants) as pool:
        futures = {
            tenant: pool.submit(
                land_database,
                spark,
                tenant,
                db_type,
                connections[tenant],
                watermarks.get(tenant, INITIAL_WATERMARK),
                mode,
                until,
                landing_dir,
            )
            for tenant, db_type in db_types.items()
            if tenant in connections
        }
    for tenant, future in futures.items():
        if error := future.exception():
            logger.error("The extract of tenant %s failed", tenant, exc_info=error)
            errors[tenant] = format_error(error)
    return landing_dir, errors


def format_error(error: BaseException) -> str:
    """Format an exception's type and message on one line, without the JVM stack trace."""
    message = str(error).partition("\n\tat ")[0].partition("JVM stacktrace")[0]
    return " ".join([f"{type(error).__name__}:", *message.split()])


def extract_from_databases(
    spark: SparkSession,
    data_dir: str,
    connections: Mapping[str, ConnectionConfig],
    reconciliation: bool = False,
    until: datetime | None = None,
) -> DataFrame:
    """Land each configured tenant's changes from its SQL Server, Postgres or MariaDB database.

    A daily extract starts at the 'fact' watermark. A reconciliation starts at the older 'recon' watermark and
    queries in 'recon' mode, picking up anything the daily runs since then may have missed. Returns the control
    totals and the ``landing_dir``.
    """
    tenants = spark.read.schema(TENANTS).parquet(f"{data_dir}/tenants.parquet")
    run_log = spark.read.schema(RUN_LOG).parquet(f"{data_dir}/run_log.parquet")

    supported, unsupported = select_tenants(tenants)
    mode = "recon" if reconciliation else "daily"
    watermarks = get_watermarks(run_log, MODE_PROCESSES[mode])
    landing_dir, errors = land_databases(
        spark, supported, connections, watermarks, mode, until or datetime.now(UTC)
    )
    if len(errors) == len(supported):
        raise RuntimeError(f"No tenant could be extracted: {unsupported | errors}")
    totals = summarise_landing(landing_dir, tenants, unsupported | errors)
    return totals.withColumn("landing_dir", lit(landing_dir))


def conform_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Add named, typed columns parsed from each raw row's ``cells``, an array of strings in feed column order.

    Extra cells are dropped, and missing or blank ones are null. A cell that fails to parse becomes null and is
    counted in ``bad_cells``. ``reason`` is 'unknown_feed' or 'bad_cells' for invalid rows, and null otherwise.
    """
    feed_columns = {
        "header": ["enquiry_no", *HEADER_COLUMNS],
        "country": ["enquiry_no", *COUNTRY_COLUMNS],
        "tag": ["enquiry_no", *TAG_COLUMNS],
    }
    types = {
        name: FEEDS[feed][name].dataType
        for feed, columns in feed_columns.items()
        for name in columns
    }
    cell_exprs = {
        name: coalesce(
            *[
                when(col("feed") == feed, get("cells", columns.index(name)))
                for feed, columns in feed_columns.items()
                if name in columns
            ]
        )
        for name in types
    }
    is_known_feed = col("feed").isin(*feed_columns).eqNullSafe(True)
    reason = when(~is_known_feed, "unknown_feed").when(
        col("bad_cells") > 0, "bad_cells"
    )
    return cast_columns(raw_df.withColumns(cell_exprs), types).withColumn(
        "reason", reason
    )


def conform_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply column names and types to the raw rows of known feeds.

    Rows with unparseable cells or an unknown feed are written in their raw form to ``raw_quarantine`` in
    ``output_dir``, overwriting it.
    """
    typed_df = conform_raw_rows(
        spark.read.schema(RAW_FEED_ROWS).parquet(f"{data_dir}/raw_feed_rows.parquet")
    )
    (
        typed_df.select(*RAW_FEED_ROWS.fieldNames(), "reason")
        .filter(col("reason").isNotNull())
        .hint("rebalance", "tenant_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("tenant_id")
        .parquet(
            f"{output_dir or new_output_dir(spark, 'conformed')}/{RAW_QUARANTINE.name}"
        )
    )
    return typed_df.filter(col("feed").isin(*FEEDS)).drop("cells", "reason")
