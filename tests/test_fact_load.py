"""Tests for fact merges: outcomes, idempotency, late-arriving batches, failure recovery and rebuilds."""

import logging
import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import get, pmod

from forwardbook.operators import sql_equivalents
from forwardbook.plans import fact_load, legacy_import
from forwardbook.sources import lookup
from forwardbook.sources import store as store_module
from forwardbook.sources.store import (
    BOOKING_STATE,
    COUNTRY_FACTS,
    COUNTRY_SNAPSHOT,
    QUARANTINE,
    RAW_QUARANTINE,
    TAG_FACTS,
    read_table,
)
from tests.support import (
    FeedBuilder,
    assert_same_rows,
    list_data_files,
    failure_after_writing,
    generate_edge_case_feeds,
    parse_utc_timestamp,
    collect_sorted_rows,
    run_sql,
)


def read_country_facts(spark, store):
    """Return the stored country facts, asserting that a plain Parquet read gives the same rows."""
    facts_df = read_table(spark, store, COUNTRY_FACTS)
    rows = collect_sorted_rows(
        facts_df, "enquiry_no", "booking_month", "country_code", "booking_value"
    )
    parquet_df = spark.read.parquet(f"{store}/{COUNTRY_FACTS.name}")
    assert (
        collect_sorted_rows(
            parquet_df, "enquiry_no", "BookingMonth", "country_code", "booking_value"
        )
        == rows
    )
    return rows


def test_merge_handles_every_outcome_and_is_idempotent(spark, store, seven_bookings):
    fact_load.merge_feeds(store, *seven_bookings.frames(spark))
    unchanged_files = list_data_files(
        f"{store}/{COUNTRY_FACTS.name}", "2025-11"
    ) | list_data_files(store, "2025-01")

    batch = FeedBuilder()
    batch.save(
        1,
        "2026-04-02",
        "2025-11-10",
        "2026-06-15",
        {"KE": 400, "IN": 600},
        ["Riding", "Family"],
        pax=2,
    )
    batch.save(2, "2026-04-02", "2026-04-24", "2026-04-24", {"KE": 550})
    batch.save(
        3,
        "2026-04-02",
        "2025-08-02",
        "2028-03-31",
        {"PE": 300},
        ["Family"],
        pax=3,
        tour_type="GRP",
    )
    batch.cancel(5, "2026-04-02", "2024-12-01")
    batch.cancel(6, "2026-04-02", None)
    batch.save(7, "2026-04-02", "2026-01-15", "2026-04-23", {"IN": 150})
    batch.save(8, "2026-04-02", "2026-01-15", "2026-04-23", {"IN": 150})
    batch.cancel(9, "2026-04-02", "2026-01-15")
    batch.save(10, "2026-04-02", "2026-01-15", None, {"IN": 150})
    batch.save(11, "2026-04-02", "2026-01-15", "2026-04-23", {"IN": -5})
    batch.save(0, "2026-04-02", "2026-01-15", "2026-04-23", {"IN": 5})
    outcomes_df = fact_load.merge_feeds(store, *batch.frames(spark))

    expected_outcomes = {
        1: "B",
        2: "C",
        3: "D",
        5: "E",
        7: "C",
        8: "A",
        9: "skipped",
        10: "errors",
    }
    assert (
        dict(collect_sorted_rows(outcomes_df, "enquiry_no", "outcome"))
        == expected_outcomes
    )
    assert read_country_facts(spark, store) == [
        (1, "2025-11", "IN", 600),
        (1, "2025-11", "KE", 400),
        (2, "2026-04", "KE", 550),
        (3, "2025-08", "PE", 300),
        (4, "2025-08", "PE", 200),
        (6, "2025-01", "KE", 250),
        (7, "2026-01", "IN", 150),
        (8, "2026-01", "IN", 150),
    ]
    assert collect_sorted_rows(
        read_table(spark, store, TAG_FACTS), "enquiry_no", "booking_fy", "tag_name"
    ) == [
        (1, "2025-2026", "Family"),
        (1, "2025-2026", "Riding"),
        (3, "2025-2026", "Family"),
    ]
    assert unchanged_files <= list_data_files(store)

    state = {
        row["enquiry_no"]: row
        for row in fact_load.locate_bookings(spark, store).toArrow().to_pylist()
    }
    assert sorted(state) == [1, 2, 3, 4, 6, 7, 8]
    assert spark.read.parquet(f"{store}/{BOOKING_STATE.name}").count() == 7
    assert (
        state[1]["updated_on"]
        == state[3]["created_on"]
        == parse_utc_timestamp("2026-04-01")
    )
    assert state[3]["updated_on"] == parse_utc_timestamp("2026-04-02")
    assert state[3]["parquet_file"] == "fact_bookingcountries/BookingMonth=2025-08"

    files_before = list_data_files(store)
    fact_load.merge_feeds(store, *batch.frames(spark))
    assert list_data_files(store) == files_before
    assert collect_sorted_rows(
        read_table(spark, store, QUARANTINE), "enquiry_no", "reason"
    ) == [
        (0, "bad_key"),
        (10, "no_departure"),
        (11, "negative_value"),
    ]


def test_large_out_of_order_batches_match_single_load(
    spark, store, tmp_path, monkeypatch
):
    # Set the thresholds to 0 to force these small batches through the large-batch code paths.
    monkeypatch.setattr(fact_load, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(lookup, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(store_module, "SMALL_WRITE_ROWS", 0)
    feeds = generate_edge_case_feeds(seed=3)
    batch_id_expr = pmod(F.hash("enquiry_no", "modified_at"), 3)
    for batch_id in range(3):
        fact_load.merge_feeds(
            store, *[df.filter(batch_id_expr == batch_id) for df in feeds.frames(spark)]
        )

    data_dir = feeds.write(tmp_path / "data")
    for table, query in [
        (COUNTRY_FACTS, sql_equivalents.FACT_COUNTRIES),
        (TAG_FACTS, sql_equivalents.FACT_TAGS),
        (QUARANTINE, sql_equivalents.REJECTED_ROWS),
    ]:
        assert_same_rows(
            read_table(spark, store, table).toArrow(), run_sql(query, data_dir)
        )


def test_restart_leaves_no_orphaned_rows_when_booking_month_changes_again(
    spark, store, tmp_path, monkeypatch
):
    feeds = FeedBuilder()
    feeds.save(1, "2026-01-01", "2025-01-10", "2026-06-15", {"IN": 100}, ["Family"])
    feeds.save(1, "2026-02-01", "2025-02-10", "2026-06-15", {"IN": 200}, ["Family"])
    feeds.save(1, "2026-03-01", "2025-03-10", "2026-06-15", {"IN": 300}, ["Family"])
    data_dir = feeds.write(tmp_path / "data")
    fact_load.load_pending(
        spark, data_dir, store, until=parse_utc_timestamp("2026-01-15")
    )

    with pytest.raises(OSError, match="disk"), failure_after_writing(
        COUNTRY_FACTS.name
    ):
        fact_load.load_pending(
            spark, data_dir, store, until=parse_utc_timestamp("2026-02-15")
        )
    assert collect_sorted_rows(
        fact_load.audit_store(spark, store), "finding", "state_month", "fact_month"
    ) == [("wrong_month", "2025-01", "2025-02")]

    fact_load.load_pending(spark, data_dir, store)
    assert read_country_facts(spark, store) == [(1, "2025-03", "IN", 300)]
    assert collect_sorted_rows(
        read_table(spark, store, TAG_FACTS), "booking_month"
    ) == [("2025-03",)]
    assert collect_sorted_rows(
        read_table(spark, store, BOOKING_STATE), "booking_month"
    ) == [("2025-03",)]


def test_interrupted_partition_swap_preserves_unchanged_bookings(spark, store):
    first = FeedBuilder()
    second = FeedBuilder()
    third = FeedBuilder()
    for tenant, enquiry_no in [("acme", 1), ("zeta", 11)]:
        first.save(
            enquiry_no,
            "2026-01-01",
            "2025-01-10",
            "2026-06-15",
            {"IN": 100},
            tenant=tenant,
        )
        first.save(
            enquiry_no + 1,
            "2026-01-01",
            "2025-01-10",
            "2026-06-15",
            {"KE": 7},
            tenant=tenant,
        )
        second.save(
            enquiry_no,
            "2026-01-02",
            "2025-01-10",
            "2026-06-15",
            {"IN": 200},
            tenant=tenant,
        )
    third.save(3, "2026-01-03", "2025-01-10", "2026-06-15", {"PE": 3})
    fact_load.merge_feeds(store, *first.frames(spark))
    with pytest.raises(OSError, match="disk"), failure_after_writing(
        COUNTRY_FACTS.name
    ):
        fact_load.merge_feeds(store, *second.frames(spark))
    # Simulate the worst-case failure: the old partitions are deleted, but the new ones are not yet in place.
    shutil.rmtree(f"{store}/{COUNTRY_FACTS.name}")

    fact_load.merge_feeds(store, *third.frames(spark))
    acme_rows = [
        (1, "2025-01", "IN", 200),
        (2, "2025-01", "KE", 7),
        (3, "2025-01", "PE", 3),
    ]
    assert read_country_facts(spark, store) == acme_rows
    assert store_module.find_obsolete_paths(spark, store).isEmpty()
    fact_load.merge_feeds(store, *second.frames(spark))
    assert read_country_facts(spark, store) == [
        *acme_rows,
        (11, "2025-01", "IN", 200),
        (12, "2025-01", "KE", 7),
    ]
    assert store_module.find_obsolete_paths(spark, store).count() == 1


def test_merge_after_interrupted_reload_keeps_booking_in_one_partition(
    spark, store, tmp_path
):
    feeds, next_batch = FeedBuilder(), FeedBuilder()
    feeds.save(1, "2026-01-01", "2025-01-10", "2026-06-15", {"IN": 100})
    fact_load.merge_feeds(store, *feeds.frames(spark))
    feeds.save(1, "2026-02-01", "2025-02-10", "2026-06-15", {"IN": 200})
    with pytest.raises(OSError, match="disk"), failure_after_writing(
        COUNTRY_FACTS.name
    ):
        fact_load.reload_bookings(spark, feeds.write(tmp_path / "data"), store)

    next_batch.save(1, "2026-03-01", "2025-03-10", "2026-06-15", {"IN": 300})
    assert collect_sorted_rows(
        fact_load.merge_feeds(store, *next_batch.frames(spark)), "outcome"
    ) == [("D",)]
    assert read_country_facts(spark, store) == [(1, "2025-03", "IN", 300)]


def test_unparsable_raw_value_is_quarantined_without_failing_load(
    spark, store, tmp_path
):
    feeds = FeedBuilder()
    dates = ["2026-06-15 00:00", None, None, None, "2025-11-10"]
    for key, value in [("1", "100.005"), ("2", "1,000"), ("-3", "5")]:
        feeds.add(
            "raw_feed_rows",
            tenant_id="acme",
            feed="header",
            cells=[key, "C1", "FIT", "G1", *dates, value],
        )
        feeds.add(
            "raw_feed_rows",
            tenant_id="acme",
            feed="country",
            cells=[key, "IN", "India", "100.005", "2"],
        )
    feeds.add("raw_feed_rows", tenant_id="junk", feed=None, cells=None)
    data_dir = feeds.write(tmp_path / "data")

    expected = [
        ("acme", 6, 1, 1, 1, 1, 0, Decimal("100.01"), 2),
        ("junk", 1, 1, 0, 0, 0, 0, 0, 0),
    ]
    assert (
        collect_sorted_rows(fact_load.raw_feed_load(spark, data_dir, store), "*")
        == expected
    )
    files_before = list_data_files(store) - list_data_files(store, "run_log")
    assert (
        collect_sorted_rows(fact_load.raw_feed_load(spark, data_dir, store), "*")
        == expected
    )
    assert list_data_files(store) - list_data_files(store, "run_log") == files_before
    assert collect_sorted_rows(
        read_table(spark, store, RAW_QUARANTINE), "reason", get("cells", 9)
    ) == [
        ("bad_cells", "1,000"),
        ("unknown_feed", None),
    ]


def test_legacy_import_preserves_values_and_supports_merges(spark, store, tmp_path):
    legacy_files = {
        "fact_bookingcountries/BookingMonth=2024-01/data.parquet": {
            "EnquiryNo": [1],
            "BookingValue": [0.1 + 0.2],
        },
        "fact_bookingcountries/BookingMonth=2024-01/_tmp_1.parquet": {
            "EnquiryNo": [1],
            "BookingValue": [9.0],
        },
        "fact_bookingcountries/BookingMonth=2024-02/data.parquet": {
            "EnquiryNo": [],
            "BookingValue": [],
        },
        "fact_bookingcountries/BookingMonth=2025-01/data.parquet": {
            "EnquiryNo": [2, 3],
            "BookingValue": [Decimal("7.0050"), None],
            "CountryCode": [None, None],
        },
        "fact_bookingcountries_snapshot/SnapshotDate=2025-04-24/data.parquet": {
            "SnapshotDate": ["2025-04-24"],
            "RelativeDepartureMonth": [3],
            "BookingValue": [1e15],
        },
    }
    for relative_path, columns in legacy_files.items():
        path = tmp_path / "old" / "tenant_id=0042" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), path)

    for _ in range(2):
        legacy_import.import_store(spark, str(tmp_path / "old"), store)
    unchanged_rows = [(2, "2025-01", None, Decimal("7.01")), (3, "2025-01", None, None)]
    assert read_country_facts(spark, store) == [
        (1, "2024-01", None, Decimal("0.30")),
        *unchanged_rows,
    ]
    snapshot_df = read_table(spark, store, COUNTRY_SNAPSHOT)
    assert collect_sorted_rows(
        snapshot_df, "tenant_id", "snapshot_date", "rdm", "booking_value"
    ) == [("0042", date(2025, 4, 24), 3, 10**15)]

    batch = FeedBuilder()
    batch.save(1, "2026-01-01", "2025-06-01", "2026-06-15", {"IN": 100}, tenant="0042")
    assert collect_sorted_rows(
        fact_load.merge_feeds(store, *batch.frames(spark)), "outcome"
    ) == [("D",)]
    assert read_country_facts(spark, store) == [
        (1, "2025-06", "IN", 100),
        *unchanged_rows,
    ]


def test_reload_leaves_no_duplicate_or_orphaned_rows(
    spark, store, tmp_path, seven_bookings
):
    fact_load.merge_feeds(store, *seven_bookings.frames(spark))
    seven_bookings.cancel(1, "2026-04-02", "2025-11-10")
    seven_bookings.save(5, "2026-04-02", "2025-02-01", "2025-06-20", {"IN": 800})
    data_dir = seven_bookings.write(tmp_path / "data")

    outcomes_df = fact_load.reload_bookings(spark, data_dir, store)
    assert collect_sorted_rows(outcomes_df, "outcome") == [("A",)] * 6 + [("skipped",)]
    assert fact_load.locate_bookings(spark, store).count() == 6
    for table, query in [
        (COUNTRY_FACTS, sql_equivalents.FACT_COUNTRIES),
        (TAG_FACTS, sql_equivalents.FACT_TAGS),
    ]:
        assert_same_rows(
            read_table(spark, store, table).toArrow(), run_sql(query, data_dir)
        )


def test_rebuild_month_can_empty_and_repopulate_partition(
    spark, store, tmp_path, seven_bookings, monkeypatch
):
    fact_load.merge_feeds(store, *seven_bookings.frames(spark))
    seven_bookings.write(tmp_path / "data")
    rows_before = read_country_facts(spark, store)

    seven_bookings.cancel(1, "2026-04-02", "2025-11-10")
    seven_bookings.cancel(2, "2026-04-02", "2026-04-24")
    unchanged_files = list_data_files(store) - list_data_files(
        f"{store}/{COUNTRY_FACTS.name}", "2025-11"
    )
    fact_load.rebuild_month(
        spark, seven_bookings.write(tmp_path / "later"), store, "2025-11"
    )
    assert read_country_facts(spark, store) == [
        row for row in rows_before if row[0] != 1
    ]
    assert read_table(spark, store, COUNTRY_FACTS, periods=["2025-11"]).isEmpty()
    assert unchanged_files < list_data_files(store)

    monkeypatch.setattr(fact_load, "BROADCAST_ROW_LIMIT", 0)
    fact_load.rebuild_month(spark, str(tmp_path / "data"), store, "2025-11")
    assert read_country_facts(spark, store) == rows_before


def test_read_table_handles_corrupt_and_unexpected_files(spark, store, caplog):
    assert read_table(spark, store, COUNTRY_FACTS).collect() == []

    table_dir = Path(store, COUNTRY_FACTS.name)
    for subdir in [
        "BookingMonth=2025-01",
        "BookingMonth=2025-01.bak",
        "copy",
        "BookingMonth=2025-02",
    ]:
        (table_dir / "tenant_id=007" / subdir).mkdir(parents=True)
        pq.write_table(
            pa.table({"enquiry_no": [1]}),
            table_dir / "tenant_id=007" / subdir / "data.parquet",
        )
    # Simulate an unrelated file and a corrupt Parquet file.
    (table_dir / "tenant_id=007" / "notes.txt").write_text("Notes")
    (table_dir / "tenant_id=007" / "BookingMonth=2025-02" / "data.parquet").write_text(
        "No Parquet at all"
    )

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, store, COUNTRY_FACTS).collect()
    with caplog.at_level(logging.WARNING):
        df = read_table(spark, store, COUNTRY_FACTS, skip_unreadable=True)
    assert collect_sorted_rows(
        df, "tenant_id", "booking_month", "enquiry_no", "country_name"
    ) == [("007", "2025-01", 1, None)]
    assert "BookingMonth=2025-02/data.parquet" in caplog.text
    assert "2025-01" not in caplog.text


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        store_module.ensure_checkpoint_dir(session)

    session.conf.get.return_value = "hdfs:///shared/"
    assert store_module.new_output_dir(session, "landing").startswith(
        "hdfs:///shared/landing-"
    )
