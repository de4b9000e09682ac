"""Tests that an incremental load scans the feed history only once."""

from datetime import date

import pytest

from forwardbook.plans import fact_load
from forwardbook.sources.extracts import record_run
from forwardbook.sources.store import COUNTRY_FACTS, read_table
from tests.support import parse_utc_timestamp, collect_sorted_rows


@pytest.fixture
def data_dir(spark, store, tmp_path, seven_bookings):
    """Write feeds in which one booking was modified after the store's watermark."""
    record_run(spark, store, "fact", ["acme"], parse_utc_timestamp("2026-04-05"))
    seven_bookings.save(
        8, "2026-04-10", "2026-01-15", "2026-06-15", {"IN": 150}, ["Riding"]
    )
    return seven_bookings.write(tmp_path / "feeds")


@pytest.fixture
def planned(monkeypatch):
    """Capture each feed used to plan a merge, and whether it was cached at the time."""
    captured = []
    original_split = fact_load.split_by_crowding

    def split_spy(feeds, *sizes):
        captured.extend((feed, feed.storageLevel.useDisk) for feed in feeds)
        return original_split(feeds, *sizes)

    monkeypatch.setattr(fact_load, "split_by_crowding", split_spy)
    return captured


def test_load_caches_extract_until_merge_completes(spark, store, data_dir, planned):
    fact_load.load_pending(spark, data_dir, store)
    assert [
        (was_cached, feed.storageLevel.useDisk) for feed, was_cached in planned
    ] == [(True, False)] * 3
    assert collect_sorted_rows(
        read_table(spark, store, COUNTRY_FACTS), "enquiry_no"
    ) == [(8,)]
