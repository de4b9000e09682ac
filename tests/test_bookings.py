"""Tests for calendar rules, fingerprints and change detection against hand-computed and brute-force results."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    spark_partition_id,
    timestamp_millis,
    when,
)

from forwardbook.functions import rules
from forwardbook.functions.groups import with_group_aggregates
from forwardbook.operators.bookings import assemble_versions, get_live_bookings
from forwardbook.operators.changes import classify_versions, with_adjacent_value
from tests.support import FeedBuilder, generate_edge_case_feeds, collect_sorted_rows


def test_leap_day_falls_back_to_february_28():
    dates = [str(day) for day in rules.same_day_across_years(date(2024, 2, 29))]
    assert dates == [
        "2024-02-29",
        "2023-02-28",
        "2022-02-28",
        "2021-02-28",
        "2020-02-29",
        "2019-02-28",
    ]


def test_financial_years_and_relative_months(spark):
    row = spark.range(1).select(
        rules.financial_year(lit(date(2025, 7, 31))),
        rules.financial_year(lit(date(2025, 8, 1))),
        rules.relative_month(lit(date(2026, 4, 1)), lit(date(2026, 4, 24))),
        rules.relative_month(lit(date(2026, 9, 1)), lit(date(2026, 4, 24))),
    )
    assert tuple(row.first()) == ("2024-2025", "2025-2026", 1, 6)


def test_retention_window_bounds_are_inclusive(spark):
    retained = ["2026-04-24", "2026-03-25", "2025-04-24", "2021-03-25"]
    dropped = ["2026-04-25", "2026-03-24", "2025-04-25", "2020-04-24"]
    retention_flags = [
        rules.is_retained(lit(date.fromisoformat(day)), date(2026, 4, 24), 30, 5)
        for day in retained + dropped
    ]
    assert (
        list(spark.range(1).select(*retention_flags).first())
        == [True] * 4 + [False] * 4
    )
    with pytest.raises(ValueError, match="negative"):
        rules.is_retained(col("day"), date(2026, 4, 24), -1, 5)


def test_fingerprint_matches_known_value(spark, seven_bookings):
    version = (
        assemble_versions(*seven_bookings.frames(spark))
        .filter(col("enquiry_no") == 1)
        .first()
    )
    assert version.canonical_text == (
        "1|C1|FIT|G1|2026-06-15|NULL|NULL|NULL|2025-11-10|1000.00|2"
        "|||1|IN|India|600.00|2||1|KE|Kenya|400.00|2"
        "|||1|Family|1000.00|2||1|Riding|1000.00|2"
    )
    assert (
        version.data_hash
        == "ee3ebc2f33326173ef8e5d0cd9c50686fb47ea6f0bcf7211a25703c068bf2e92"
    )


def test_fingerprint_ignores_child_order_but_detects_content_changes(spark):
    feeds = FeedBuilder()
    trip_dates = ("2025-11-10", "2026-06-15")
    feeds.save(1, "2026-01-01", *trip_dates, {"IN": 6, "KE": 4}, ["Family", "Riding"])
    feeds.save(
        1, "2026-01-02", *trip_dates, {"KE": 4, "IN": 6}, ["Riding", "Family", "Riding"]
    )
    feeds.save(
        1,
        "2026-01-03",
        *trip_dates,
        {"IN": 6, "KE": 4},
        ["Family", "Riding"],
        return_date=date(2026, 7, 1),
    )
    feeds.save(1, "2026-01-04", *trip_dates, {"IN": 5, "KE": 5}, ["Family", "Riding"])
    feeds.save(1, "2026-01-05", *trip_dates, {"IN": 6, "KE": 4}, ["Family"])

    hashes = [
        digest
        for _, digest in collect_sorted_rows(
            assemble_versions(*feeds.frames(spark)), "modified_at", "data_hash"
        )
    ]
    assert hashes[0] == hashes[1]
    assert len(set(hashes)) == 4


def test_live_bookings_ignore_invalid_versions_and_isolate_tenants(spark):
    feeds = FeedBuilder()
    for tenant in ["acme", "other"]:
        feeds.save(
            1, "2026-01-01", "2025-11-10", "2026-06-15", {"IN": 100}, tenant=tenant
        )
    feeds.save(1, "2026-01-02", None, None, pax=0)
    feeds.save(1, "2026-01-03", "2025-11-10", "2026-06-15", {"IN": -5})
    feeds.save(1, "2026-01-04", "2025-11-10", "2026-06-15", {"IN": 200})
    feeds.save(1, "2026-01-04", "2025-11-10", None, {"IN": 300})
    feeds.cancel(1, "2026-01-05", "2025-11-10", tenant="other")

    live_bookings = get_live_bookings(feeds.frames(spark)[0])
    assert collect_sorted_rows(live_bookings, "tenant_id", "booking_value") == [
        ("acme", 100)
    ]


def test_outcomes_match_sequential_replay(spark):
    feeds = generate_edge_case_feeds(seed=11)
    # Add one booking updated many times an hour and another updated many times a minute, with entire hours
    # or minutes that contain only invalid versions.
    for tick in range(0, 600, 7):
        time_str = f"{tick // 60:02}:{tick % 60:02}"
        departs_on = None if tick // 60 in (0, 3, 4) or tick % 5 == 0 else "2026-06-15"
        value = tick // 20 % 3
        for enquiry_no, saved_at in [
            (999, f"2026-02-01 {time_str}"),
            (998, f"2026-02-01 09:{time_str}"),
        ]:
            feeds.save(
                enquiry_no,
                saved_at,
                f"2025-1{tick // 200}-01",
                departs_on,
                {"IN": value},
                pax=int(departs_on is None),
            )
    versions = assemble_versions(*feeds.frames(spark))

    expected, state = [], {}
    for version in sorted(versions.collect(), key=lambda row: row.modified_at):
        booking_key = (version.tenant_id, version.enquiry_no)
        month = f"{version.booking_date:%Y-%m}"
        stored_month, stored_hash = state.get(booking_key, (None, None))
        if not version.booking_value and not version.no_of_pax:
            outcome = "E" if state.pop(booking_key, None) else "skipped"
        elif version.departure_date is None:
            outcome = "errors"
        elif version.data_hash == stored_hash:
            outcome = "B"
        else:
            outcome = {None: "A", month: "C"}.get(stored_month, "D")
            state[booking_key] = (month, version.data_hash)
        expected.append((*booking_key, version.modified_at, outcome, stored_month))

    assert {row[3] for row in expected} == {
        "A",
        "B",
        "C",
        "D",
        "E",
        "skipped",
        "errors",
    }
    actual = collect_sorted_rows(
        classify_versions(versions),
        "tenant_id",
        "enquiry_no",
        "modified_at",
        "outcome",
        "stored_month",
    )
    assert actual == sorted(expected)


@pytest.mark.parametrize(
    "millis_apart, most_rows",
    [(10_000, 40_000), (18, 50_000)],
    ids=["for weeks", "in one hour"],
)
def test_skewed_booking_is_distributed_across_partitions(
    spark, millis_apart, most_rows
):
    # AQE would coalesce partitions this small, hiding how the rows were distributed.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    versions = session.range(200_000).select(
        "id",
        lit(1).alias("enquiry_no"),
        lit("acme").alias("tenant_id"),
        timestamp_millis(col("id") * millis_apart).alias("modified_at"),
    )
    lagged = with_adjacent_value(versions, "previous", "id")
    is_mismatch = coalesce("previous", lit(-1)) != col("id") - 1
    partition_stats = lagged.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), count_if(is_mismatch).alias("wrong")
    )
    assert all(
        stats.rows < most_rows and stats.wrong == 0
        for stats in partition_stats.collect()
    )


def test_group_aggregates_attach_once_to_each_row_of_skewed_group(spark):
    group_key = (
        when(col("id") < 5000, "hot")
        .when(col("id") < 5002, "pair")
        .when(col("id") == 5002, "alone")
    )
    df = with_group_aggregates(
        spark.range(5005).withColumn("key", group_key),
        ["key"],
        "id",
        F.max("id").alias("last"),
    )
    assert collect_sorted_rows(
        df.groupBy("key", "group_size", "last").count(), "*"
    ) == [
        (None, None, None, 2),
        ("alone", None, None, 1),
        ("hot", 5000, 4999, 5000),
        ("pair", 2, 5001, 2),
    ]
