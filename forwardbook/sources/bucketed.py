"""Join the stored country facts to their tags without a shuffle, using a bucketed copy of both tables.

    <store>/bucketed_facts/<number>/<table>/    the facts, bucketed identically by booking key in both tables
    <store>/bucketed_facts/<number>/ranges/     a digest of the source files for each tenant and key range

The fact tables are partitioned by month and key range, which keeps merges cheap but does not help Spark join them.
In the copy, all rows of a booking are co-located, so each task joins one bucket from each table.

Merges never update the copy. Readers compare its digests with the current fact files, read unchanged key ranges
from the copy, and shuffle only the rest. A stale copy therefore affects performance but never correctness, and key
ranges whose trips have all ended stay valid indefinitely.
"""

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from forwardbook.schemas import BOOKING_KEY
from forwardbook.sources.store import (
    BOOKING_STATE,
    BUCKETED_FACTS,
    COUNTRY_FACTS,
    TAG_FACTS,
    Partition,
    Table,
    list_bucketed_copies,
    recover_interrupted_writes,
    folder_pattern,
    glob,
    resolve_hadoop_path,
    is_in_partitions,
    list_partitions,
    loose_file_pattern,
    parse_partition_path,
    read_partitions,
    read_table,
    scan_table,
    run_concurrently,
)

FACT_TABLES = (COUNTRY_FACTS, TAG_FACTS)
# Target bytes per bucket across both tables' files, used when the caller gives no bucket count.
BUCKET_BYTES = 1 << 27
KEY_RANGE_TYPE = pa.struct(
    {
        "tenant_id": pa.string(),
        "key_range": pa.string(),
        "digest": pa.string(),
        "buckets": pa.int32(),
    }
)


def compute_range_digests(
    spark: SparkSession, store: str, tenants: Collection[str] | None
) -> tuple[dict[Partition, str], int]:
    """Return a digest of both tables' files per tenant and key range, and the total bytes, using only file metadata."""
    files_by_range, total_bytes = defaultdict(list), 0
    for table in FACT_TABLES:
        for status in glob(spark, f"{folder_pattern(store, table, tenants)}/[^_.]*"):
            folder, _, name = status.getPath().toString().rpartition("/")
            tenant, month, key_range = parse_partition_path(folder, table)
            if tenants is None or tenant in tenants:
                length = status.getLen()
                files_by_range[tenant, key_range].append(
                    (table.name, month, name, length, status.getModificationTime())
                )
                total_bytes += length
    return {
        key: hashlib.sha256(repr(sorted(files)).encode()).hexdigest()
        for key, files in files_by_range.items()
    }, total_bytes


@contextmanager
def catalog_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Spark keeps bucket metadata only in a catalog."""
    name = f"forwardbook_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def bucket_facts(
    spark: SparkSession, store: str, num_buckets: int | None = None
) -> DataFrame:
    """Write a new bucketed copy of all tenants' facts, and return its number of ``key_ranges`` per tenant.

    By default, ``num_buckets`` scales with the data size, with at least one bucket per core. Readers use only complete
    copies, so an interrupted job leaves the previous copy active. ``find_obsolete_paths`` lists all inactive copies.
    """
    if num_buckets is not None and num_buckets < 1:
        raise ValueError("There must be at least one bucket")
    recover_interrupted_writes(spark, store)
    digests, total_bytes = compute_range_digests(spark, store, None)
    num_buckets = num_buckets or min(
        max(total_bytes // BUCKET_BYTES, spark.sparkContext.defaultParallelism),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    version = (
        max(
            (
                int(folder.rpartition("/")[2])
                for folder in list_bucketed_copies(spark, store)
            ),
            default=0,
        )
        + 1
    )
    folder = f"{store}/{BUCKETED_FACTS}/{version:08}"

    def write_bucketed_table(table: Table) -> None:
        # Repartitioning uses the bucketing hash, so each bucket is one file. Sorting lets readers skip row groups.
        rows = scan_table(spark, store, table, folder_pattern(store, table)).select(
            *table.columns, "key_range"
        )
        writer = rows.repartition(num_buckets, *BOOKING_KEY).write.bucketBy(
            num_buckets, *BOOKING_KEY
        )
        with catalog_name(spark) as name:
            writer.sortBy("tenant_id", *table.row_order).saveAsTable(
                name, "parquet", path=f"{folder}/{table.name}"
            )

    run_concurrently(spark, write_bucketed_table, FACT_TABLES)
    entries = pa.array(
        [(*key, digest, num_buckets) for key, digest in digests.items()], KEY_RANGE_TYPE
    )
    ranges = spark.createDataFrame(pa.Table.from_struct_array(entries))
    ranges.coalesce(1).write.parquet(f"{folder}/ranges")
    fs, marker = resolve_hadoop_path(spark, f"{folder}/_READY")
    fs.createNewFile(marker)
    return ranges.groupBy("tenant_id", "buckets").agg(count("*").alias("key_ranges"))


def read_bucketed_table(
    spark: SparkSession, folder: str, table: Table, num_buckets: int
) -> DataFrame:
    """Read one table of a copy through the catalog, so Spark knows it is bucketed by booking key."""
    location = f"{folder}/{table.name}".replace("\\", "\\\\").replace("'", "\\'")
    with catalog_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({table.schema.toDDL()}, key_range string) USING parquet "
            f"CLUSTERED BY ({', '.join(BOOKING_KEY)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


def tagged_facts(
    spark: SparkSession,
    store: str,
    tenants: Collection[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read the country facts of ``tenants`` (default all), with one row per fact and ``tag_name`` of its booking.

    ``where`` is a predicate on the booking header columns that both tables share, and is applied to each before the
    join. The result is the same whether the bucketed copy is current, stale or missing.
    """
    where = lit(True) if where is None else where

    def join_tags(countries: DataFrame, tags: DataFrame) -> DataFrame:
        # Tag facts are unique per booking and tag, so this join introduces no duplicates.
        joined = countries.filter(where).join(
            tags.filter(where).select(*BOOKING_KEY, "tag_name"), BOOKING_KEY
        )
        return joined.select(*COUNTRY_FACTS.columns, "tag_name")

    ready_copies = [
        folder
        for folder, is_ready in list_bucketed_copies(spark, store).items()
        if is_ready
    ]
    # Files outside the key range partitions are never copied, and can contain rows for any booking.
    if not ready_copies or any(
        glob(spark, loose_file_pattern(store, table, tenants, None))
        for table in FACT_TABLES
    ):
        return join_tags(
            *(read_table(spark, store, table, tenants) for table in FACT_TABLES)
        )

    tenant_filter = lit(True) if tenants is None else col("tenant_id").isin(*tenants)
    entries = (
        spark.read.parquet(f"{ready_copies[-1]}/ranges").filter(tenant_filter).collect()
    )
    copy_digests, (current_digests, _) = {
        row[:2]: row.digest for row in entries
    }, compute_range_digests(spark, store, tenants)
    changed_ranges = {
        key
        for key in copy_digests.keys() | current_digests.keys()
        if copy_digests.get(key) != current_digests.get(key)
    }

    def read_changed_ranges(table: Table) -> DataFrame:
        partitions = list_partitions(
            spark, store, table, {tenant for tenant, _ in changed_ranges}
        )
        return read_partitions(
            spark,
            store,
            table,
            [key for key in partitions if (key[0], key[2]) in changed_ranges],
        )

    if copy_digests.keys() <= changed_ranges:
        return join_tags(
            *(read_table(spark, store, table, tenants) for table in FACT_TABLES)
        )
    is_current = tenant_filter & ~is_in_partitions(changed_ranges, BOOKING_STATE)
    bucketed_dfs = [
        read_bucketed_table(spark, ready_copies[-1], table, entries[0].buckets).filter(
            is_current
        )
        for table in FACT_TABLES
    ]
    unchanged = join_tags(bucketed_dfs[0], bucketed_dfs[1].hint("merge"))
    return (
        unchanged.unionByName(join_tags(*map(read_changed_ranges, FACT_TABLES)))
        if changed_ranges
        else unchanged
    )
