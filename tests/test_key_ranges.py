"""Tests for key range partitioning: which partitions a merge rewrites and how many rows a lookup scans."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit

from forwardbook.plans import fact_load
from forwardbook.sources import lookup
from forwardbook.sources.lookup import BatchKeys, find_bookings
from forwardbook.sources.store import (
    BOOKING_STATE,
    BOOKINGS_PER_RANGE,
    COUNTRY_FACTS,
    KEY_RANGES,
    LOOKUP_PAGE_ROWS,
    TAG_FACTS,
    read_table,
    replace_partitions,
)
from tests.support import FeedBuilder, list_data_files, collect_sorted_rows

TRIP_DATES = ("2025-03-10", "2026-06-15")
# Two bookings in key range 0 (one through modulo wraparound), two in range 1 and one in range 2.
FIRST = 1
WRAPPED = KEY_RANGES * BOOKINGS_PER_RANGE + 1
SECOND = BOOKINGS_PER_RANGE
NEIGHBOUR = 2 * BOOKINGS_PER_RANGE - 1
THIRD = 2 * BOOKINGS_PER_RANGE


@pytest.fixture
def ranged_store(spark, store):
    feeds = FeedBuilder()
    for tenant in ("acme", "zeta"):
        for enquiry_no in (FIRST, WRAPPED, SECOND, NEIGHBOUR, THIRD):
            feeds.save(
                enquiry_no,
                "2026-01-01",
                *TRIP_DATES,
                {"IN": 100},
                ["Family"],
                tenant=tenant,
            )
    fact_load.merge_feeds(store, *feeds.frames(spark))
    return store


def load_and_get_rewritten_dirs(spark, store: str, batch: FeedBuilder) -> set[str]:
    files_before = list_data_files(store)
    fact_load.merge_feeds(store, *batch.frames(spark))
    return {
        str(file.parent.relative_to(store))
        for file in files_before ^ list_data_files(store)
    }


def fact_partition_dirs(month: str, key_range: int) -> set[str]:
    return {
        f"{t.name}/tenant_id=acme/BookingMonth={month}/KeyRange={key_range}"
        for t in (COUNTRY_FACTS, TAG_FACTS)
    }


def test_single_booking_change_reads_and_rewrites_one_key_range_per_table(
    spark, ranged_store
):
    target_files = list_data_files(ranged_store, "tenant_id=acme") & list_data_files(
        ranged_store, "KeyRange=1"
    )
    unrelated_files = {
        file: file.read_bytes() for file in list_data_files(ranged_store) - target_files
    }
    for file in unrelated_files:
        file.write_text("Corrupt content, made up for this test")
    state_dir = "booking_state/tenant_id=acme/KeyRange=1"

    amendment = FeedBuilder()
    month_change = FeedBuilder()
    cancellation = FeedBuilder()
    amendment.save(SECOND, "2026-01-02", *TRIP_DATES, {"KE": 7})
    month_change.save(
        SECOND, "2026-01-03", "2025-04-01", TRIP_DATES[1], {"KE": 8}, ["Riding"]
    )
    cancellation.cancel(NEIGHBOUR, "2026-01-04", TRIP_DATES[0])
    assert load_and_get_rewritten_dirs(spark, ranged_store, amendment) == {
        state_dir,
        *fact_partition_dirs("2025-03", 1),
    }
    assert load_and_get_rewritten_dirs(spark, ranged_store, month_change) == {
        state_dir,
        *fact_partition_dirs("2025-03", 1),
        *fact_partition_dirs("2025-04", 1),
    }
    cancelled_dir = "cancelled_bookings/tenant_id=acme"
    assert load_and_get_rewritten_dirs(spark, ranged_store, cancellation) == {
        state_dir,
        cancelled_dir,
        *fact_partition_dirs("2025-03", 1),
    }

    for file, content in unrelated_files.items():
        file.write_bytes(content)
    parquet_df = spark.read.parquet(f"{ranged_store}/{COUNTRY_FACTS.name}").filter(
        "tenant_id = 'acme'"
    )
    assert collect_sorted_rows(
        parquet_df, "enquiry_no", "BookingMonth", "KeyRange", "booking_value"
    ) == [
        (FIRST, "2025-03", 0, 100),
        (SECOND, "2025-04", 1, 8),
        (THIRD, "2025-03", 2, 100),
        (WRAPPED, "2025-03", 0, 100),
    ]
    assert fact_load.audit_store(spark, ranged_store).isEmpty()


@pytest.mark.parametrize("broadcast_limit", [1_000_000, 0])
def test_lookup_finds_active_bookings_per_tenant(
    spark, ranged_store, broadcast_limit, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_ROW_LIMIT", broadcast_limit)
    cancellation = FeedBuilder()
    cancellation.cancel(THIRD, "2026-01-04", TRIP_DATES[0])
    fact_load.merge_feeds(ranged_store, *cancellation.frames(spark))

    keys = [
        ("acme", WRAPPED),
        ("acme", WRAPPED),
        ("acme", 2),
        ("acme", THIRD),
        ("zeta", THIRD),
        ("other", FIRST),
    ]
    keys_df = spark.createDataFrame(keys, "tenant_id string, enquiry_no long")
    files = list_data_files(ranged_store)
    result_df = find_bookings(ranged_store, keys_df).withColumn(
        "data_hash", length("data_hash")
    )
    assert collect_sorted_rows(result_df, "*") == [
        ("acme", 2, False, None, None),
        ("acme", THIRD, False, None, None),
        ("acme", WRAPPED, True, "2025-03", 64),
        ("other", FIRST, False, None, None),
        ("zeta", THIRD, True, "2025-03", 64),
    ]
    assert list_data_files(ranged_store) == files
    assert find_bookings(ranged_store, keys_df.limit(0)).isEmpty()
    assert (
        collect_sorted_rows(find_bookings(f"{ranged_store}/missing", keys_df), "found")
        == [(False,)] * 5
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and sum Spark's numOutputRows metric over its Parquet scans."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", False)
    try:
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    finally:
        df.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def test_lookup_scan_scales_with_batch_size_not_store_size(spark, tmp_path):
    def count_rows_read(store_size: int, keys: list[int]) -> int:
        store = str(tmp_path / str(store_size))
        if not Path(store).exists():
            df = spark.range(1, store_size).select(
                lit("acme").alias("tenant_id"), col("id").alias("enquiry_no")
            )
            replace_partitions(df.to(BOOKING_STATE.schema), [], store, BOOKING_STATE)
        keys_df = spark.createDataFrame(
            [("acme", key) for key in keys], "tenant_id string, enquiry_no long"
        )
        assert collect_sorted_rows(
            BatchKeys.of(keys_df).read(store, BOOKING_STATE), "enquiry_no"
        ) == [(key,) for key in keys]
        return count_scanned_rows(BatchKeys.of(keys_df).read(store, BOOKING_STATE))

    assert (
        count_rows_read(50_000, [25_500])
        == count_rows_read(900_000, [25_500])
        == LOOKUP_PAGE_ROWS
    )
    assert count_rows_read(900_000, [25_500, 425_500, 825_500]) == 3 * LOOKUP_PAGE_ROWS
    # Looking up keys at both ends of a key range does not scan every row between them.
    assert count_rows_read(900_000, [20_000, 30_500, 39_999]) == 3 * LOOKUP_PAGE_ROWS
    # Key spans are merged when there are too many to push down, and every key is still found.
    assert (
        count_rows_read(900_000, list(range(500, 900_000, BOOKINGS_PER_RANGE)))
        < 900_000 / 3
    )


def test_key_spans_cover_every_batch_key(spark):
    random_keys = random.Random(3).sample(range(100_000), 90)
    large_keys = [2**62 + 9000 * i for i in range(9)]
    boundary_keys = [
        -(2**63),
        -BOOKINGS_PER_RANGE,
        -1,
        0,
        lookup.SLICE_NUMBERS - 1,
        lookup.SLICE_NUMBERS,
        NEIGHBOUR,
        2**63 - 1,
    ]
    for keys in (boundary_keys, [FIRST, WRAPPED], large_keys, random_keys):
        keys_df = spark.createDataFrame(
            [("acme", key) for key in keys], "tenant_id string, enquiry_no long"
        )
        assert keys_df.filter(BatchKeys.of(keys_df).in_spans()).count() == len(keys)


def test_rows_outside_key_range_partitions_are_readable_but_block_merges(
    spark, ranged_store
):
    misplaced_file = Path(
        ranged_store,
        COUNTRY_FACTS.name,
        "tenant_id=acme",
        "BookingMonth=2025-03",
        "data.parquet",
    )
    pq.write_table(pa.table({"enquiry_no": [77]}), misplaced_file)
    assert read_table(spark, ranged_store, COUNTRY_FACTS, ["acme"]).count() == 6

    batch = FeedBuilder()
    files_before = list_data_files(ranged_store)
    batch.save(77, "2026-01-02", *TRIP_DATES, {"KE": 7})
    with pytest.raises(ValueError, match="data.parquet lies in no key range"):
        fact_load.merge_feeds(ranged_store, *batch.frames(spark))
    Path(
        ranged_store, BOOKING_STATE.name, "tenant_id=acme", "BookingMonth=2025-03"
    ).mkdir()
    with pytest.raises(ValueError, match="BookingMonth=2025-03 lies in no key range"):
        fact_load.merge_feeds(ranged_store, *batch.frames(spark))
    assert list_data_files(ranged_store) == files_before


def test_partition_discovery_parallelism_is_capped(spark, store):
    sc = spark.sparkContext
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    num_ranges = 40 + 2 * sc.defaultParallelism
    original_parallelism = spark.conf.get(conf_key)
    for key_range in range(num_ranges):
        partition_dir = Path(
            store, BOOKING_STATE.name, "tenant_id=acme", f"KeyRange={key_range}"
        )
        partition_dir.mkdir(parents=True)
        pq.write_table(
            pa.table({"enquiry_no": [key_range * BOOKINGS_PER_RANGE]}),
            partition_dir / "data.parquet",
        )
    spark.conf.set(conf_key, 10_000)
    sc.setLocalProperty("spark.jobGroup.id", store)
    try:
        state_df = read_table(spark, store, BOOKING_STATE)
        assert spark.conf.get(conf_key) == "10000"
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(conf_key, original_parallelism)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(store)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert [tracker.getStageInfo(stage).numTasks for stage in stages] == [
        2 * sc.defaultParallelism
    ]
    assert state_df.count() == num_ranges
