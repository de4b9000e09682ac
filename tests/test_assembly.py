"""Tests that versions are assembled in a single pass, even when the feeds contain duplicate rows."""

import pytest

from forwardbook.functions import groups
from forwardbook.operators.bookings import assemble_versions
from forwardbook.plans import fact_load
from tests.support import FeedBuilder, get_physical_plan, collect_sorted_rows

TRIP_DATES = ("2025-11-10", "2026-06-15")


def test_assembly_plan_has_one_sort_and_one_window(spark, seven_bookings, capsys):
    plan = get_physical_plan(
        assemble_versions(*seven_bookings.frames(spark), crowded=False), capsys
    )
    assert (plan.count("- Sort "), plan.count("- Window ")) == (1, 1)


@pytest.mark.parametrize("crowded", [False, True])
def test_deduplication_keeps_last_header_and_first_child_per_key(spark, crowded):
    feeds = FeedBuilder()
    feeds.save(1, "2026-04-01", *TRIP_DATES, {"KE": 4}, ["NULL", None])
    feeds.save(1, "2026-04-01", *TRIP_DATES, {"KE": 5, "IN": 2}, [None])
    duplicated_feeds = [feed.union(feed) for feed in feeds.frames(spark)]

    (version,) = assemble_versions(*duplicated_feeds, crowded).collect()
    assert version.canonical_text == (
        "1|C1|FIT|G1|2026-06-15|NULL|NULL|NULL|2025-11-10|7.00|1"
        "|||1|IN|India|2.00|1||1|KE|Kenya|4.00|1"
        "|||1|NULL|4.00|1||1|NULL|4.00|1"
    )
    assert [tag.tag_name for tag in version.tags] == [None, "NULL"]
    assert crowded or [duplicate.feed for duplicate in version.repeats] == [
        "country",
        "country",
        "tag",
        "tag",
    ]


def test_merge_plan_partition_count_scales_with_feed_size(spark, store, monkeypatch):
    monkeypatch.setattr(groups, "SORT_ROWS", 10, raising=False)
    feeds = FeedBuilder()
    for enquiry_no in range(1, 61):
        feeds.save(enquiry_no, "2026-04-01", *TRIP_DATES, {"IN": enquiry_no})
    outcomes, _ = fact_load.plan_merge(store, *feeds.frames(spark))
    assert outcomes.rdd.getNumPartitions() == 12
    assert collect_sorted_rows(outcomes, "enquiry_no", "outcome") == [
        (enquiry_no, "A") for enquiry_no in range(1, 61)
    ]
