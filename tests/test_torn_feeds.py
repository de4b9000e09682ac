"""Streaming tests for booking versions split across files, micro-batches, feeds and restarts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from forwardbook.__main__ import main
from forwardbook.schemas import FEEDS, MIXED_FEED
from forwardbook.sources.store import BOOKING_STATE, COUNTRY_FACTS, read_table
from tests.support import FeedBuilder, collect_sorted_rows

TRIP_DATES = ("2025-03-10", "2026-06-15")


def union_feeds(spark, feeds: FeedBuilder, *feed_names: str):
    """Union the named feeds (all by default) into one DataFrame with the MIXED_FEED schema."""
    dfs = [
        df.withColumn("feed", lit(feed)).to(MIXED_FEED)
        for feed, df in zip(FEEDS, feeds.frames(spark))
    ]
    return (
        dfs[0]
        .union(dfs[1])
        .union(dfs[2])
        .filter(col("feed").isin(*(feed_names or FEEDS)))
    )


def countries(spark, store: str) -> list[tuple]:
    return collect_sorted_rows(
        read_table(spark, store, COUNTRY_FACTS),
        "enquiry_no",
        "booking_month",
        "country_code",
    )


def test_cli_streams_compacts_and_lists_pending_rows(spark, store, tmp_path, capsys):
    feeds, inbox = FeedBuilder(), tmp_path / "inbox"
    feeds.save(1, "2026-01-01", *TRIP_DATES, {"IN": 1, "KE": 2})
    for feed in FEEDS:
        Path(inbox, feed).mkdir(parents=True)
    feeds.frames(spark)[1].repartitionByRange(2, "row_seq").write.mode(
        "append"
    ).parquet(f"{inbox}/country")
    assert (
        main(
            [
                "stream",
                "--store",
                store,
                "--inbox",
                str(inbox),
                "--separate",
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )

    capsys.readouterr()
    assert main(["compact", "--store", store]) == 0
    assert capsys.readouterr().out.splitlines()[1:] == ["feed_journal\tacme\t2\t1"]
    assert main(["waiting", "--store", store]) == 0
    assert [
        line.split("\t")[5] for line in sorted(capsys.readouterr().out.splitlines()[1:])
    ] == ["IN", "KE"]


def test_live_command_prints_booking_position(spark, store, tmp_path, capsys):
    feeds, inbox = FeedBuilder(), tmp_path / "inbox"
    feeds.save(1, "2026-01-01", "2026-01-01", TRIP_DATES[1], {"IN": 1, "KE": 2})
    for feed, df in zip(FEEDS, feeds.frames(spark)):
        df.write.parquet(f"{inbox}/{feed}")
    assert (
        main(["live", "--store", store, "--inbox", str(inbox), "--date", "2026-04-24"])
        == 0
    )
    lines = capsys.readouterr().out.splitlines()[1:]
    assert [line.split("\t")[:4] for line in lines] == [["acme", "3", "3.00", "0.00"]]
