"""Tests that the bucketed copy of the facts joins without a shuffle and never changes results, even when stale."""

import shutil
from datetime import date

import pytest
from pyspark.sql.functions import col

from forwardbook.__main__ import main
from forwardbook.plans import snapshots
from forwardbook.plans.fact_load import merge_feeds
from forwardbook.schemas import BOOKING_KEY
from forwardbook.sources.bucketed import bucket_facts, tagged_facts
from forwardbook.sources.store import (
    COUNTRY_FACTS,
    TAG_FACTS,
    TAG_SNAPSHOT,
    read_table,
    find_obsolete_paths,
)
from tests.support import (
    FeedBuilder,
    list_data_files,
    failure_after_writing,
    get_physical_plan,
    collect_sorted_rows,
)

TRIP = ("2025-11-10", "2026-06-15")
TODAY = date(2026, 4, 24)
TENANTS = ["", "0042", "a b/c=d"]


def reference_bridge_rows(spark, store: str) -> list[tuple]:
    tags = read_table(spark, store, TAG_FACTS).select(*BOOKING_KEY, "tag_name")
    return collect_sorted_rows(
        read_table(spark, store, COUNTRY_FACTS).join(tags, BOOKING_KEY),
        *COUNTRY_FACTS.columns,
        "tag_name",
    )


def get_scanned_fact_dirs(df) -> set[str]:
    """Return the leaf partition directories that a query scans in the fact tables, excluding the bucketed copy."""
    return {
        file.split("/")[-2] for file in df.inputFiles() if "bucketed_facts" not in file
    }


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Build a store with three tenants, each with bookings in three key ranges."""
    feeds = FeedBuilder()
    store = str(tmp_path_factory.mktemp("bucketed") / "store")
    for tenant in TENANTS:
        for enquiry_no in [1, 2, 3, 20_001, 20_002, 40_001]:
            tags = ["Family", None, "Riding"][: enquiry_no % 4]
            feeds.save(
                enquiry_no,
                "2026-04-01",
                *TRIP,
                {"IN": enquiry_no, None: 1},
                tags,
                tenant=tenant,
            )
    merge_feeds(store, *feeds.frames(spark))
    return store


@pytest.fixture
def store(loaded, tmp_path):
    return str(shutil.copytree(loaded, tmp_path / "store"))


def test_join_on_fresh_bucketed_copy_has_no_exchange(spark, store, capsys):
    expected = reference_bridge_rows(spark, store)
    assert "Exchange" in get_physical_plan(tagged_facts(spark, store), capsys)
    assert collect_sorted_rows(bucket_facts(spark, store, 4), "*") == [
        (tenant, 4, 3) for tenant in TENANTS
    ]

    bridge = tagged_facts(spark, store, where=col("departure_date") >= TODAY)
    plan = get_physical_plan(bridge, capsys)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert (
        plan.count("Bucketed: true")
        == plan.count("GreaterThanOrEqual(departure_date")
        == 2
    )
    assert collect_sorted_rows(bridge, "*") == expected and not get_scanned_fact_dirs(
        bridge
    )
    assert collect_sorted_rows(tagged_facts(spark, store, [""]), "*") == [
        row for row in expected if row[0] == ""
    ]
    assert len(list_data_files(store, "bucketed_facts/00000001/fact")) <= 2 * 4
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("forwardbook")
    ]


def test_only_key_ranges_changed_since_bucketing_are_read_from_fact_tables(
    spark, store
):
    bucket_facts(spark, store, 4)
    feeds = FeedBuilder()
    feeds.save(
        20_001,
        "2026-04-10",
        "2025-12-01",
        "2026-07-01",
        {"KE": 5},
        ["Walking"],
        tenant="a b/c=d",
    )
    feeds.cancel(40_001, "2026-04-10", TRIP[0], tenant="")
    feeds.save(60_001, "2026-04-10", *TRIP, {"PE": 7}, ["Family"], tenant="new")
    feeds.save(60_001, "2026-04-10", *TRIP, {"PE": 7}, tenant="0042")
    merge_feeds(store, *feeds.frames(spark))

    bridge = tagged_facts(spark, store)
    expected = reference_bridge_rows(spark, store)
    assert collect_sorted_rows(bridge, "*") == expected
    assert get_scanned_fact_dirs(bridge) == {"KeyRange=1", "KeyRange=2", "KeyRange=3"}
    tenant_bridge = tagged_facts(spark, store, ["0042"])
    assert collect_sorted_rows(tenant_bridge, "*") == [
        row for row in expected if row[0] == "0042"
    ]
    assert get_scanned_fact_dirs(tenant_bridge) <= {"KeyRange=3"}
    assert collect_sorted_rows(
        tagged_facts(spark, store, ["new"]), "enquiry_no", "tag_name"
    ) == [(60_001, "Family")]

    snapshots.run_snapshots(spark, store, TODAY, prior_years=0)
    totals_by_tag = (
        read_table(spark, store, TAG_SNAPSHOT)
        .groupBy("tenant_id", "tag_name")
        .sum("booking_value")
    )
    assert collect_sorted_rows(totals_by_tag, "*") == collect_sorted_rows(
        bridge.groupBy("tenant_id", "tag_name").sum("booking_value"), "*"
    )


def test_detects_externally_added_or_removed_files(spark, store):
    bucket_facts(spark, store, 2)
    month_dir = f"{store}/{TAG_FACTS.name}/tenant_id=0042/BookingMonth=2025-11"
    before, (file,) = reference_bridge_rows(spark, store), list_data_files(
        month_dir, "KeyRange=2"
    )
    shutil.move(file, month_dir)
    assert collect_sorted_rows(tagged_facts(spark, store), "*") == before
    next(
        path for path in list_data_files(month_dir) if "KeyRange" not in str(path)
    ).unlink()
    assert (
        collect_sorted_rows(tagged_facts(spark, store), "*")
        == reference_bridge_rows(spark, store)
        != before
    )


def test_incomplete_copy_is_ignored_and_superseded_copies_are_obsolete(spark, store):
    bucket_facts(spark, store, 2)
    with failure_after_writing("/ranges"), pytest.raises(OSError):
        bucket_facts(spark, store, 3)
    assert {
        file.split("/")[-3] for file in tagged_facts(spark, store).inputFiles()
    } == {"00000001"}
    assert [row.path[-2:] for row in find_obsolete_paths(spark, store).collect()] == [
        "02"
    ]

    assert main(["bucket", "--store", store, "--buckets", "5"]) == 0
    assert [row.path[-2:] for row in find_obsolete_paths(spark, store).collect()] == [
        "01",
        "02",
    ]
    assert collect_sorted_rows(
        tagged_facts(spark, store), "*"
    ) == reference_bridge_rows(spark, store)


def test_handles_empty_store_and_rejects_invalid_bucket_count(spark, tmp_path):
    assert (
        bucket_facts(spark, str(tmp_path)).isEmpty()
        and tagged_facts(spark, str(tmp_path)).isEmpty()
    )
    with pytest.raises(ValueError, match="at least one"):
        bucket_facts(spark, str(tmp_path), 0)
