"""Tests that a tenant's initial load writes each row once and recovers from failures like any other load."""

import shutil

import pytest
from pyspark.sql import DataFrameWriter

from forwardbook.plans import fact_load
from forwardbook.sources import store as stores
from forwardbook.sources.store import (
    BOOKING_STATE,
    COUNTRY_FACTS,
    TAG_FACTS,
    read_table,
)
from tests.support import FeedBuilder, list_data_files, collect_sorted_rows

TENANTS = ["", "0042", "a b/c=d"]


def make_feeds(
    modified_at: str, booking_date: str, tenants: list[str] = TENANTS
) -> FeedBuilder:
    feeds = FeedBuilder()
    for tenant in tenants:
        feeds.save(
            1,
            modified_at,
            booking_date,
            "2026-06-15",
            {"IN": 100},
            ["Family"],
            tenant=tenant,
        )
    return feeds


def collect_booking_months(spark, store: str) -> list[list]:
    return [
        collect_sorted_rows(
            read_table(spark, store, table), "tenant_id", "booking_month"
        )
        for table in fact_load.MERGED_TABLES
    ]


@pytest.fixture
def written(monkeypatch):
    """Record the inode of every Parquet file written to the store, including temporary files."""
    inodes = set()
    original_write = DataFrameWriter.parquet

    def write_and_record_inodes(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        inodes.update(file.stat().st_ino for file in list_data_files(path))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_inodes)
    return inodes


def test_initial_load_commits_every_written_file(spark, store, written):
    fact_load.merge_feeds(store, *make_feeds("2026-01-01", "2025-01-10").frames(spark))
    assert (
        collect_booking_months(spark, store)
        == [[(tenant, "2025-01") for tenant in TENANTS]] * 3
    )
    assert written == {file.stat().st_ino for file in list_data_files(store)}
    assert not list_data_files(store, "_staged")


def test_initial_load_recovers_from_interrupted_partition_move(
    spark, store, monkeypatch
):
    original_move_tenants = stores.move_tenants

    def fail_on_tag_facts(spark, source, store, table, tenants):
        if table == TAG_FACTS:
            shutil.copytree(
                f"{source}/{table.name}/tenant_id=0042",
                f"{store}/{table.name}/tenant_id=0042",
            )
            raise OSError("The disk is full")
        original_move_tenants(spark, source, store, table, tenants)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk"):
        patch.setattr(stores, "move_tenants", fail_on_tag_facts)
        fact_load.merge_feeds(
            store, *make_feeds("2026-01-01", "2025-01-10").frames(spark)
        )
    assert stores.has_partitions(
        spark, store, COUNTRY_FACTS
    ) and not stores.has_partitions(spark, store, BOOKING_STATE)

    fact_load.merge_feeds(
        store, *make_feeds("2026-02-01", "2025-02-10", ["0042"]).frames(spark)
    )
    assert collect_sorted_rows(
        read_table(spark, store, BOOKING_STATE), "tenant_id"
    ) == [("0042",)]
    stores.recover_interrupted_writes(spark, store)
    assert (
        collect_booking_months(spark, store)
        == [[("", "2025-01"), ("0042", "2025-02"), ("a b/c=d", "2025-01")]] * 3
    )
    assert stores.find_obsolete_paths(spark, store).count() == 1
