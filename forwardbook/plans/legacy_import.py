"""Migrate a legacy store written by a single-machine pipeline.

A legacy store is partitioned as ``tenant_id=<id>/<table>/BookingMonth=<yyyy-MM>`` or ``SnapshotDate=<date>``.
Its snapshots record positions that the current facts can no longer reproduce, so they are copied and never rebuilt.
"""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    instr,
    lit,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from forwardbook.functions.rules import utc_day
from forwardbook.schemas import BOOKING_KEY
from forwardbook.sources.extracts import INITIAL_WATERMARK
from forwardbook.sources.store import (
    BOOKING_STATE,
    COUNTRY_FACTS,
    COUNTRY_SNAPSHOT,
    EMPTY_FOLDER_VALUE,
    PERIOD_FOLDERS,
    TAG_FACTS,
    TAG_SNAPSHOT,
    Table,
    ensure_checkpoint_dir,
    few_listing_tasks,
    recover_interrupted_writes,
    glob,
    replace_partitions,
    run_concurrently,
)

# Legacy column names that differ from ours by more than case and underscores.
COLUMN_RENAMES = {"RelativeDepartureMonth": "rdm"}
CONCURRENT_FOOTER_READS = 16


def group_files_by_schema(spark: SparkSession, pattern: str) -> list[list[str]]:
    """Group the non-empty Parquet files matching a glob pattern by schema. Only footers are read."""
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def read_file_schema(file_status) -> tuple[str, str | None]:
        footer = reader.readFooter(hadoop_conf, file_status.getPath())
        has_rows = any(block.getRowCount() for block in footer.getBlocks())
        return file_status.getPath().toString(), (
            footer.getFileMetaData().getSchema().toString() if has_rows else None
        )

    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(CONCURRENT_FOOTER_READS) as pool:
        for path, schema in pool.map(read_file_schema, list(glob(spark, pattern))):
            # Escape special characters, because Spark treats paths as glob patterns.
            paths_by_schema[schema].append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path))
    return [paths for schema, paths in paths_by_schema.items() if schema]


def unescape_path(encoded: Column) -> Column:
    """URL-decode a directory name or file URI, preserving literal plus signs."""
    return coalesce(try_url_decode(replace(encoded, lit("+"), lit("%2B"))), encoded)


def read_legacy_table(
    spark: SparkSession, legacy_store: str, table: Table
) -> DataFrame:
    """Read a legacy table for all tenants, conformed to the current column names and types.

    The legacy pipeline inferred types per file, so amounts may be floating point in one and decimal in another.
    A single Parquet scan cannot read both, so each schema is scanned separately. Columns may be named ``EnquiryNo``
    or ``enquiry_no``. Files with a leading underscore are skipped as leftovers, and a missing table reads as empty.
    """
    period_folder, period_pattern = PERIOD_FOLDERS[table.period]
    pattern = f"{legacy_store}/tenant_id=*/{table.name}/{period_folder}={period_pattern}/[^_.]*.parquet"

    def partition_value(depth: int) -> Column:
        folder = substring_index(
            substring_index("_metadata.file_path", "/", -depth), "/", 1
        )
        return substr(folder, instr(folder, "=") + 1)

    # This is evaluated per row, so only decode names that contain an escape sequence.
    tenant = when(
        partition_value(4).contains("%"),
        unescape_path(unescape_path(partition_value(4))),
    ).otherwise(partition_value(4))
    partition_columns = {
        "tenant_id": when(tenant == EMPTY_FOLDER_VALUE, "").otherwise(tenant),
        table.period: substring_index(partition_value(2), "=", -1).try_cast(
            table.schema[table.period].dataType
        ),
    }

    def conform_to_schema(df: DataFrame) -> DataFrame:
        # An all-null column has no reliable type. Cast mismatched types via string, which works for any source type.
        source_columns = {
            COLUMN_RENAMES.get(name, name)
            .replace("_", "")
            .lower(): utc_day(df[name]) if dtype == "timestamp" else df[name]
            for name, dtype in df.dtypes
        }
        columns = {
            name: source_columns.get(name.replace("_", ""), lit(None))
            for name in table.columns
        }
        for source_field, field in zip(
            df.select(*columns.values()).schema, table.schema
        ):
            if source_field.dataType != field.dataType:
                columns[field.name] = columns[field.name].cast("string")
        columns |= partition_columns
        return df.select(
            *[
                columns[field.name].cast(field.dataType).alias(field.name)
                for field in table.schema
            ]
        )

    file_groups = group_files_by_schema(spark, pattern)
    with few_listing_tasks(spark):
        scans = [conform_to_schema(spark.read.parquet(*paths)) for paths in file_groups]
    df = (
        reduce(DataFrame.union, scans)
        if scans
        else spark.createDataFrame([], table.schema)
    )
    return df.filter(col(table.period).isNotNull())


def import_store(spark: SparkSession, legacy_store: str, store: str) -> None:
    """Copy both fact tables and both snapshots from a legacy store into a new one, without modifying the source.

    Amounts are rounded to the cent, and all other values are preserved. Each partition overwrites the one for the
    same tenant and period, so the import is idempotent. The booking state is derived from the facts, without
    data hashes, so the next version of each booking replaces, moves or deletes its imported rows.
    """
    ensure_checkpoint_dir(spark)
    recover_interrupted_writes(spark, store)

    def copy_table(table: Table) -> DataFrame:
        # The legacy files are immutable, so nothing is cached and each pass reads only the columns it needs.
        df = read_legacy_table(spark, legacy_store, table)
        replace_partitions(df, [], store, table)
        return df

    countries, tags, *_ = run_concurrently(
        spark, copy_table, (COUNTRY_FACTS, TAG_FACTS, COUNTRY_SNAPSHOT, TAG_SNAPSHOT)
    )
    state = (
        countries.unionByName(tags, allowMissingColumns=True)
        .groupBy(*BOOKING_KEY)
        .agg(
            F.max("booking_month").alias("booking_month"),
            lit(INITIAL_WATERMARK).alias("version_at"),
        )
        .to(BOOKING_STATE.schema)
    )
    replace_partitions(state.checkpoint(), [], store, BOOKING_STATE)
