"""Tests for manual and automatic compaction of append-only tables, and for pruning expired snapshots on read."""

import shutil
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from forwardbook.plans import fact_load, snapshots
from forwardbook.sources import extracts
from forwardbook.sources import store as stores
from forwardbook.sources.store import (
    CANCELLED_BOOKINGS,
    COUNTRY_FACTS,
    COUNTRY_SNAPSHOT,
    QUARANTINE,
    RUNS,
    SPARE_FILES,
    compact_store,
    read_table,
)
from tests.support import (
    FeedBuilder,
    list_data_files,
    failure_after_writing,
    parse_utc_timestamp,
    get_physical_plan,
    collect_sorted_rows,
)

TRIP_DATES = ("2025-03-10", "2026-06-15")
TODAY = date(2026, 4, 24)


def collect_table_rows(spark, store: str) -> dict:
    return {
        table: collect_sorted_rows(read_table(spark, store, table), "*")
        for table in (RUNS, QUARANTINE, CANCELLED_BOOKINGS)
    }


@pytest.fixture(scope="module")
def three_runs(spark, tmp_path_factory):
    """Build a store from three runs. Each cancels booking 1; the first cancels booking 2 and the last reinstates it."""
    store = str(tmp_path_factory.mktemp("runs") / "store")
    for day in (1, 2, 3):
        batch, saved_at = FeedBuilder(), f"2026-01-0{day}"
        batch.last_seq = 100 * day
        batch.cancel(1, saved_at, TRIP_DATES[0])
        batch.save(-day, saved_at, *TRIP_DATES, tenant="a b/c=d")
        if day == 1:
            batch.cancel(2, saved_at, TRIP_DATES[0])
        if day == 3:
            batch.save(2, saved_at, *TRIP_DATES, {"IN": 100})
        fact_load.merge_feeds(store, *batch.frames(spark))
        extracts.record_run(
            spark, store, "fact", ["acme", ""], parse_utc_timestamp("2026-01-02")
        )
    return store


def test_compaction_drops_only_superseded_rows(spark, store, three_runs):
    shutil.copytree(three_runs, store)
    before = collect_table_rows(spark, store)
    fact_files = list_data_files(store, "KeyRange")
    assert collect_sorted_rows(compact_store(spark, store, ["acme"]), "*") == [
        ("cancelled_bookings", "acme", 3, 1),
        ("run_log", "acme", 3, 1),
    ]
    for _ in range(2):
        assert {row.files_after for row in compact_store(spark, store).collect()} == {1}
        after = collect_table_rows(spark, store)
        assert (
            after[RUNS] == before[RUNS]
            and after[QUARANTINE] == before[QUARANTINE]
            and len(after[RUNS]) == 6
        )
        # Only the latest cancellation per booking remains: booking 1's third and booking 2's only one.
        assert after[CANCELLED_BOOKINGS] == before[CANCELLED_BOOKINGS][2:]
    assert (
        list_data_files(store, "KeyRange") == fact_files
        and len(list_data_files(store) - fact_files) == 4
    )

    late_batch = FeedBuilder()
    late_batch.save(1, "2026-01-02 12:00", *TRIP_DATES, {"PE": 9999})
    assert collect_sorted_rows(
        fact_load.merge_feeds(store, *late_batch.frames(spark)), "outcome"
    ) == [("stale",)]
    assert collect_sorted_rows(
        read_table(spark, store, COUNTRY_FACTS), "enquiry_no"
    ) == [(2,)]
    assert compact_store(spark, f"{store}/missing").isEmpty()


def test_interrupted_compaction_loses_no_data_despite_intervening_run(
    spark, store, three_runs
):
    shutil.copytree(three_runs, store)
    before = collect_table_rows(spark, store)
    with pytest.raises(OSError, match="disk"), failure_after_writing(RUNS.name):
        compact_store(spark, store)
    # Simulate the worst-case failure: the old files are deleted and the new ones are not yet in place.
    shutil.rmtree(f"{store}/{RUNS.name}")

    assert extracts.read_stored_watermarks(spark, store, "fact", ["acme"]) == {
        "acme": parse_utc_timestamp("2026-01-02")
    }
    extracts.record_run(
        spark, store, "recon", ["acme"], parse_utc_timestamp("2026-02-01")
    )
    compact_store(spark, store)
    after = collect_table_rows(spark, store)
    assert after[RUNS][:-1] == before[RUNS] and after[RUNS][-1][:3] == (
        7,
        "acme",
        "recon",
    )
    assert (
        after[QUARANTINE] == before[QUARANTINE] and len(after[CANCELLED_BOOKINGS]) == 2
    )


def test_compacted_file_count_scales_with_row_count(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "COMPACT_FILE_ROWS", 400)
    df = spark.range(2000).select(
        lit("acme"), col("id") % 1000, timestamp_seconds("id")
    )
    df.toDF(*CANCELLED_BOOKINGS.columns).repartition(7).write.partitionBy(
        "tenant_id"
    ).parquet(f"{store}/{CANCELLED_BOOKINGS.name}")
    assert collect_sorted_rows(
        compact_store(spark, store), "files_before", "files_after"
    ) == [(7, 3)]
    compacted_rows = collect_sorted_rows(
        read_table(spark, store, CANCELLED_BOOKINGS),
        "enquiry_no",
        unix_seconds("version_at"),
    )
    assert compacted_rows == [
        (enquiry_no, enquiry_no + 1000) for enquiry_no in range(1000)
    ]


def test_auto_compaction_bounds_file_count_across_runs(spark, store):
    file_counts = []
    for run in range(3 * SPARE_FILES + 2):
        cancellations = spark.range(run % 5, 5, numPartitions=1).select(
            lit("acme").alias("tenant_id"),
            col("id").alias("enquiry_no"),
            timestamp_seconds(lit(run)).alias("modified_at"),
            lit(False).alias("is_live"),
        )
        fact_load.record_cancellations(store, cancellations, ["acme"])
        file_counts.append(len(list_data_files(store)))
    assert file_counts == [*range(1, SPARE_FILES + 1)] * 3 + [1, 2]
    latest = (
        read_table(spark, store, CANCELLED_BOOKINGS)
        .groupBy("enquiry_no")
        .agg(F.max(unix_seconds("version_at")))
    )
    assert collect_sorted_rows(latest, "*") == [
        (enquiry_no, 3 * SPARE_FILES + 1) for enquiry_no in range(5)
    ]


def write_snapshot_dates(spark, store: str, num_days: int) -> None:
    partitions = [
        (tenant, TODAY - timedelta(days=days_ago))
        for tenant in ("acme", "zeta")
        for days_ago in range(num_days)
    ]
    df = spark.createDataFrame(partitions, "tenant_id string, snapshot_date date").to(
        COUNTRY_SNAPSHOT.schema
    )
    stores.replace_partitions(df, [], store, COUNTRY_SNAPSHOT)


def test_file_listing_and_plan_size_do_not_grow_with_expired_snapshots(
    spark, tmp_path, capsys
):
    sizes = []
    for num_days in (5, 60):
        store = str(tmp_path / f"{num_days:03}")
        write_snapshot_dates(spark, store, num_days)
        snapshots.expire_snapshots(spark, store, TODAY, retention_days=2, prior_years=0)
        snapshots.expire_snapshots(
            spark, store, TODAY, retention_days=0, prior_years=0, tenants=["zeta"]
        )
        retained_partitions = {
            ("acme", TODAY - timedelta(days=days_ago)) for days_ago in range(3)
        } | {("zeta", TODAY)}
        assert (
            stores.read_snapshot_statuses(spark, store, COUNTRY_SNAPSHOT).keys()
            == retained_partitions
        )

        df = read_table(spark, store, COUNTRY_SNAPSHOT)
        assert collect_sorted_rows(df, "tenant_id", "snapshot_date") == sorted(
            retained_partitions
        )
        plan = get_physical_plan(read_table(spark, store, COUNTRY_SNAPSHOT), capsys)
        assert "dynamicpruning" in plan
        sizes.append(
            (
                sum("SnapshotDate" in file for file in df.inputFiles()),
                plan.count("\n"),
                plan.count(","),
            )
        )
    assert sizes[0] == sizes[1] and sizes[0][0] == 6


def test_snapshots_predating_the_log_stay_readable_and_can_expire(spark, store):
    write_snapshot_dates(spark, store, 3)
    shutil.rmtree(f"{store}/snapshot_log")
    assert read_table(spark, store, COUNTRY_SNAPSHOT).count() == 6
    write_snapshot_dates(spark, store, 1)
    snapshots.expire_snapshots(spark, store, TODAY, retention_days=1, prior_years=0)
    compact_store(spark, store)
    assert read_table(spark, store, COUNTRY_SNAPSHOT).count() == 4
    assert stores.find_obsolete_paths(spark, store).count() == 2


def test_snapshot_logs_can_be_written_and_compacted_concurrently(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "SPARE_FILES", 1)

    def log_statuses(table: stores.Table) -> None:
        for status in ("filled", "expired", "filled", "empty"):
            stores.log_snapshot_dates(spark, store, table, {("acme", TODAY): status})

    stores.run_concurrently(spark, log_statuses, stores.SNAPSHOT_LOGS)
    for table, log in stores.SNAPSHOT_LOGS.items():
        assert collect_sorted_rows(read_table(spark, store, log), "status") == [
            ("empty",)
        ]
        assert stores.get_built_snapshot_partitions(spark, store, table) == {
            ("acme", TODAY): False
        }
    assert stores.find_obsolete_paths(spark, store).isEmpty()
