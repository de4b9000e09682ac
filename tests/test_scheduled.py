"""Tests for the daily run and reconciliation: watermarks, tenant failures, database sources and the CLI."""

import json
import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from forwardbook.__main__ import main, read_connections
from forwardbook.plans.snapshots import find_existing_dates
from forwardbook.schemas import FEEDS
from forwardbook.sources import extracts
from forwardbook.sources.store import COUNTRY_FACTS, read_table
from tests.support import (
    FeedBuilder,
    assert_same_rows,
    list_data_files,
    parse_utc_timestamp,
    get_physical_plan,
    collect_sorted_rows,
)

TODAY = date(2026, 4, 24)
TRIP_DATES = ("2025-11-10", "2026-06-15")


def test_full_reload_overwrites_existing_data(spark, store, tmp_path):
    initial_feeds = FeedBuilder()
    reload_feeds = FeedBuilder()
    for tenant in ["acme", "unsupported"]:
        initial_feeds.save(
            1, "2026-04-09", "2025-01-10", "2026-06-15", {"IN": 1}, tenant=tenant
        )
        initial_feeds.save(
            2, "2026-04-09", "2025-02-10", "2026-06-15", {"IN": 2}, tenant=tenant
        )
        reload_feeds.save(
            1, "2026-04-01", "2025-03-10", "2026-06-15", {"IN": 3}, tenant=tenant
        )
    assert (
        main(
            [
                "load",
                "--data",
                initial_feeds.write(tmp_path / "stored"),
                "--store",
                store,
            ]
        )
        == 0
    )
    for file in list_data_files(store, "tenant_id=acme/BookingMonth=2025-01"):
        file.write_text("Corrupt content, made up for this test")

    reload_feeds.configure(acme="postgres", unsupported="flatfile")
    assert (
        main(
            [
                "reload",
                "--data",
                reload_feeds.write(tmp_path / "source"),
                "--store",
                store,
            ]
        )
        == 1
    )
    assert collect_sorted_rows(
        read_table(spark, store, COUNTRY_FACTS),
        "tenant_id",
        "booking_month",
        "booking_value",
    ) == [
        ("acme", "2025-03", 3),
        ("unsupported", "2025-01", 1),
        ("unsupported", "2025-02", 2),
    ]


def test_cli_prints_all_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(
        "forwardbook.plans.fact_load.audit_store",
        lambda spark, store: spark.range(2500),
    )
    assert main(["audit", "--store", "unused"]) == 0
    assert capsys.readouterr().out.split() == ["id", *map(str, range(2500))]


def test_maintenance_commands(spark, store, tmp_path, seven_bookings):
    path_args = ["--data", seven_bookings.write(tmp_path / "data"), "--store", store]
    assert main(["load", *path_args, "--output", f"{tmp_path}/totals"]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/totals").agg(F.sum("bookings")).first()[0] == 7
    )
    assert main(["rebuild-month", "2025-11", *path_args]) == 0
    assert main(["audit", "--store", store, "--output", f"{tmp_path}/findings"]) == 0
    assert spark.read.parquet(f"{tmp_path}/findings").isEmpty()

    assert (
        main(
            [
                "backfill",
                *path_args,
                "--enabled",
                "--first-day",
                "2026-04-21",
                "--last-day",
                "2026-04-23",
            ]
        )
        == 0
    )
    retention_args = ["--retention-days", "1", "--prior-years", "0"]
    assert (
        main(["snapshots", "--store", store, "--date", str(TODAY), *retention_args])
        == 0
    )
    assert find_existing_dates(spark, store) == {
        ("acme", date(2026, 4, 23)),
        ("acme", TODAY),
    }


def test_watermark_filters_are_pushed_down_for_many_tenants(spark, hostile_dir, capsys):
    headers_df = spark.read.parquet(f"{hostile_dir}/header_feed.parquet")
    watermarks = {
        f"tenant{i}": parse_utc_timestamp("2026-01-01") for i in range(500)
    } | {"0042": parse_utc_timestamp("2026-04-01")}
    pending_df = headers_df.filter(extracts.is_pending(watermarks))
    expected_df = headers_df.filter(
        (col("tenant_id") != "0042")
        | (col("modified_at") >= parse_utc_timestamp("2026-04-01"))
    )
    assert pending_df.count() == expected_df.count()
    assert (
        "And(EqualTo(tenant_id,0042),GreaterThanOrEqual(modified_at"
        in get_physical_plan(pending_df, capsys)
    )


def test_extract_is_idempotent(spark, hostile_dir, tmp_path):
    first_result = extracts.extract_feeds(spark, hostile_dir, str(tmp_path)).toArrow()
    assert_same_rows(
        extracts.extract_feeds(spark, hostile_dir, str(tmp_path)).toArrow(),
        first_result,
    )
    with pytest.raises(ValueError, match="overwrite the feeds"):
        extracts.extract_feeds(spark, hostile_dir, hostile_dir)


def test_empty_extract_removes_stale_rows(spark, tmp_path, seven_bookings):
    landing_dir = str(tmp_path / "landing")
    extracts.extract_feeds(spark, seven_bookings.write(tmp_path / "data"), landing_dir)
    seven_bookings.add(
        "run_log",
        tenant_id="acme",
        process_name="fact",
        last_run_datetime=parse_utc_timestamp("2026-04-02"),
    )
    totals_df = extracts.extract_feeds(
        spark, seven_bookings.write(tmp_path / "later"), landing_dir
    )
    assert collect_sorted_rows(totals_df, "row_count") == [(0,)] * 3
    assert not list_data_files(landing_dir)


def test_database_rows_that_fail_casting_are_rejected(spark):
    source_df = spark.createDataFrame(
        [
            (1, "7", 1e7, 2),
            (2, "seven", 5.0, 2),
            (3, "7", 1e30, 2),
            (4, " ", None, None),
        ],
        "position int, number string, amount double, party short",
    ).select(
        "position",
        lit("2026-04-01 10:00:00"),
        "number",
        lit("Family"),
        "amount",
        "party",
    )
    typed_df, rejected_df = extracts.conform_source_rows(source_df, "tag", "acme")
    assert collect_sorted_rows(typed_df, "row_seq", "enquiry_no", "booking_value") == [
        (1, 7, 10_000_000),
        (4, None, None),
    ]
    assert collect_sorted_rows(rejected_df, "row_seq", "cells") == [
        (2, ["seven", "Family", "5.0", "2"]),
        (3, ["7", "Family", "1.0E30", "2"]),
    ]


def test_unparsable_raw_rows_are_quarantined_unmodified(spark, tmp_path):
    feeds = FeedBuilder()
    feeds.add(
        "raw_feed_rows",
        tenant_id="acme",
        feed="tag",
        cells=[" 7 ", " Family", "1.005", "", "extra"],
    )
    feeds.add(
        "raw_feed_rows", tenant_id="acme", feed="tag", cells=["seven", "Family", "1,5"]
    )
    feeds.add("raw_feed_rows", tenant_id="acme", feed=None, cells=["7"])
    typed_df = extracts.conform_feeds(
        spark, feeds.write(tmp_path / "data"), str(tmp_path)
    )

    rows = collect_sorted_rows(
        typed_df, "bad_cells", "enquiry_no", "tag_name", "booking_value"
    )
    assert rows == [(0, 7, " Family", Decimal("1.01")), (2, None, "Family", None)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/raw_quarantine"), "reason", "cells"
    ) == [
        ("bad_cells", ["seven", "Family", "1,5"]),
        ("unknown_feed", ["7"]),
    ]


def test_connection_secrets_are_read_from_env_and_omitted_from_repr(
    tmp_path, monkeypatch
):
    # The URL and password are dummy test values.
    monkeypatch.setenv("ACME_PASSWORD", "not-a-real-password")
    path = tmp_path / "connections.json"
    settings = {
        "url": "jdbc:postgresql://db.invalid/sales",
        "options": {"password": "${ACME_PASSWORD}"},
    }
    path.write_text(json.dumps({"acme": settings}))
    connection = read_connections(str(path))["acme"]
    assert connection.options == {"password": "not-a-real-password"}
    assert "password" not in repr(connection)
