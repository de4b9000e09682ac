"""Jobs shuffle each feed row once, and the skew-handling path produces the same results."""

import re
import uuid
from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, greatest, lit, sha2, sort_array, struct, to_json

from forwardbook import schemas
from forwardbook.functions import groups
from forwardbook.functions.screens import build_bitmap, bitmap_join_condition
from forwardbook.operators.bookings import (
    CurrentVersions,
    estimate_booking_sizes,
    build_facts,
)
from forwardbook.operators.changes import (
    amendment_fields,
    booking_history,
    classify_changes,
)
from forwardbook.operators.validation import find_rejects, find_superseded_rejects
from forwardbook.plans import fact_load, legacy_import, snapshots
from forwardbook.sources.store import (
    BOOKING_STATE,
    COUNTRY_FACTS,
    COUNTRY_SNAPSHOT,
    QUARANTINE,
    ensure_checkpoint_dir,
    read_table,
    replace_partitions,
)
from tests.support import FeedBuilder, list_data_files, generate_edge_case_feeds


def collect_row_counts(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def count_shuffled_rows(spark, job) -> int:
    """Run a job and return its total shuffle write records from Spark's stage metrics."""
    context = spark.sparkContext._jsc.sc()

    def sum_shuffle_write_records() -> int:
        context.listenerBus().waitUntilEmpty()
        job_infos = [
            tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(group_id)
        ]
        stage_ids = {
            stage_id for job_info in job_infos for stage_id in job_info.stageIds
        }
        return sum(
            context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )

    tracker = spark.sparkContext.statusTracker()
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return sum_shuffle_write_records()


def get_shuffle_keys(df) -> list[str]:
    """Return the hash partitioning keys of each shuffle in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Record the shuffle keys of each DataFrame that is checkpointed."""
    shuffle_keys, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: shuffle_keys.append(get_shuffle_keys(df)) or checkpoint(df),
    )
    return shuffle_keys


def test_plan_merge_uses_one_shuffle_and_one_checkpoint(
    spark, store, seven_bookings, checkpointed
):
    outcomes, changes = fact_load.plan_merge(store, *seven_bookings.frames(spark))
    assert checkpointed == [["enquiry_no, tenant_id"]]
    assert (outcomes.count(), changes.count()) == (7, 7)


def test_detect_skewed_keys_flags_only_oversized_groups(spark, monkeypatch):
    monkeypatch.setattr(groups, "CROWD_ROWS", 50)
    df = spark.range(1000).select(greatest("id", lit(99)).alias("key"))
    assert (
        df.filter(groups.detect_skewed_keys(df, ["key"]))
        .filter(col("key") == 99)
        .count()
        == 100
    )
    assert df.filter(groups.detect_skewed_keys(df, ["key"])).count() < 105
    assert groups.detect_skewed_keys(df.distinct(), ["key"]) is None


@pytest.mark.parametrize(
    "work_out",
    [fact_load.net_changes, fact_load.replayed_changes, fact_load.current_changes],
)
def test_skew_handling_does_not_change_batch_results(
    spark, store, monkeypatch, work_out
):
    feeds = generate_edge_case_feeds(seed=3, bookings=12).frames(spark)
    fact_load.merge_feeds(
        store, *[feed.filter(col("row_seq") % 3 > 0) for feed in feeds]
    )

    def collect_plan_results() -> list[Counter]:
        plan = fact_load.plan_batch(
            feeds, fact_load.stored_state(store, feeds[0]), work_out
        )
        changes = plan.changes.withColumn("months", sort_array("months")).select(
            to_json(struct("*"))
        )
        return [
            collect_row_counts(plan.outcomes),
            collect_row_counts(changes),
            collect_row_counts(plan.rejects),
        ]

    baseline = collect_plan_results()
    monkeypatch.setattr(groups, "CROWD_ROWS", 15)
    assert len(fact_load.split_by_crowding(feeds)) == 2
    assert collect_plan_results() == baseline
    assert all(baseline) and baseline[2] == collect_row_counts(find_rejects(*feeds))


def test_bitmap_join_matches_exactly_the_encoded_values(spark):
    numbers = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 65, 2**40, 2**63 - 1]
    df = spark.createDataFrame(
        [(number, scope) for number in numbers for scope in "ab"],
        "n long, scope string",
    )
    expected = df.filter((col("scope") == "a") & col("n").isin(numbers[1::2]))
    actual = df.join(
        build_bitmap(expected, "n", "scope"),
        bitmap_join_condition("n", "scope"),
        "left_semi",
    )
    assert collect_row_counts(actual) == collect_row_counts(expected)


def test_reload_shuffles_feeds_once_and_detects_moved_rows(
    spark, store, tmp_path, seven_bookings, checkpointed
):
    fact_load.merge_feeds(store, *seven_bookings.frames(spark))
    seven_bookings.save(5, "2026-04-02", "2025-11-01", "2026-06-20", {"IN": 900})
    seven_bookings.cancel(6, "2026-04-02", "2025-11-01")
    checkpointed.clear()
    outcomes = fact_load.reload_bookings(
        spark, seven_bookings.write(tmp_path / "feeds"), store
    )
    assert checkpointed == [["enquiry_no, tenant_id"]]
    assert collect_row_counts(outcomes.select("outcome")) == {
        ("A",): 6,
        ("skipped",): 1,
    }
    facts = read_table(spark, store, COUNTRY_FACTS).filter(col("enquiry_no").isin(5, 6))
    assert collect_row_counts(facts.select("enquiry_no", "booking_month")) == {
        (5, "2025-11"): 1
    }


def test_replace_tenants_quarantines_old_versions_in_same_pass(
    spark, store, seven_bookings, checkpointed
):
    seven_bookings.save(
        7, "2026-03-01", "2026-01-15", "2026-04-23", {"IN": 150}, ["Riding", "Riding"]
    )
    outcomes = fact_load.replace_tenants(store, ["acme"], seven_bookings.frames(spark))
    assert checkpointed == [["enquiry_no, tenant_id"], []]
    assert collect_row_counts(outcomes.select("outcome")) == {("A",): 7}
    assert collect_row_counts(
        read_table(spark, store, QUARANTINE).select("enquiry_no", "reason")
    ) == {(7, "duplicate_tag"): 1}


@pytest.mark.parametrize(
    "report", [amendment_fields, booking_history, classify_changes]
)
def test_change_reports_shuffle_feeds_once(spark, hostile_dir, monkeypatch, report):
    df = report(spark, hostile_dir)
    assert [keys for keys in get_shuffle_keys(df) if "field_name" not in keys] == [
        "enquiry_no, tenant_id"
    ]
    monkeypatch.setattr(groups, "CROWD_ROWS", 15)
    assert collect_row_counts(report(spark, hostile_dir)) == collect_row_counts(df)


def test_find_superseded_rejects_checks_only_versions_with_invalid_headers(spark):
    feeds, actual = FeedBuilder(), Counter()
    for enquiry_no in range(1, 301):
        feeds.save(
            enquiry_no,
            "2026-04-01",
            "2025-11-10",
            None if enquiry_no <= 2 else "2026-06-15",
        )
    feeds.save(1, "2026-04-01", "2025-11-10", "2026-06-15")
    headers = feeds.frames(spark)[0]
    assert (
        count_shuffled_rows(
            spark,
            lambda: actual.update(
                collect_row_counts(
                    find_superseded_rejects(headers).select("enquiry_no")
                )
            ),
        )
        < 50
    )
    assert actual == {(1,): 1}


def test_stored_fingerprint_is_smaller_than_hex_string(spark, store):
    bookings = spark.range(1, 5001).select(
        lit("acme").alias("tenant_id"), col("id").alias("enquiry_no")
    )
    state = bookings.withColumn(
        "data_hash", sha2(col("enquiry_no").cast("string"), 256)
    ).to(BOOKING_STATE.schema)
    replace_partitions(state, [], store, BOOKING_STATE)
    assert sum(file.stat().st_size for file in list_data_files(store)) < 5000 * 45
    assert collect_row_counts(
        read_table(spark, store, BOOKING_STATE)
    ) == collect_row_counts(state)


@pytest.mark.parametrize("task_rows", [2_000_000, 500])
def test_backfill_shuffles_spans_instead_of_daily_rows(
    spark, store, monkeypatch, task_rows
):
    monkeypatch.setattr(snapshots, "TASK_ROWS", task_rows, raising=False)
    feeds = FeedBuilder()
    days = [date(2026, 1, day) for day in range(1, 25)]
    feeds.save(
        1, "2026-04-01", "2025-11-10", "2026-06-15", {f"C{i}": i for i in range(200)}
    )
    feeds.save(2, "2026-04-01", "2026-01-04", "2026-01-19", {"C1": 5})
    facts = build_facts(*feeds.frames(spark)[:2], schemas.COUNTRY_COLUMNS)
    replace_partitions(facts, [], store, COUNTRY_FACTS)
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: snapshots.backfill(
            spark, store, ["acme"], days[0], days[-1], enabled=True
        ),
    )
    expected = snapshots.build_snapshot(facts, days).select(*COUNTRY_SNAPSHOT.columns)
    assert collect_row_counts(
        read_table(spark, store, COUNTRY_SNAPSHOT)
    ) == collect_row_counts(expected)
    assert shuffled_rows < 200 * len(days) / 2


def test_import_does_not_checkpoint_legacy_tables(spark, store, tmp_path, checkpointed):
    for tenant in ("0042", "a%3Db c+d"):
        folder = (
            tmp_path
            / "old"
            / f"tenant_id={tenant}"
            / COUNTRY_FACTS.name
            / "BookingMonth=2025-03"
        )
        folder.mkdir(parents=True)
        pq.write_table(
            pa.table({"EnquiryNo": [7], "BookingValue": [2.5], "CountryCode": ["IN"]}),
            folder / "a.parquet",
        )
    legacy_import.import_store(spark, str(tmp_path / "old"), store)
    assert checkpointed == [["enquiry_no, tenant_id"]]
    facts = read_table(spark, store, COUNTRY_FACTS)
    actual = collect_row_counts(
        facts.select("tenant_id", "booking_month", "country_code", "booking_value")
    )
    assert actual == {
        (tenant, "2025-03", "IN", 2.5): 1 for tenant in ("0042", "a=b c+d")
    }


@pytest.mark.parametrize(("crowd_rows", "per_feed"), [(groups.CROWD_ROWS, 1), (1, 2)])
def test_facts_use_one_shuffle_per_feed_unless_skewed(
    spark, monkeypatch, checkpointed, crowd_rows, per_feed
):
    monkeypatch.setattr(groups, "CROWD_ROWS", crowd_rows)
    headers, countries, _ = feeds = generate_edge_case_feeds(
        seed=3, bookings=12
    ).frames(spark)
    facts = CurrentVersions.of(headers, sizes=estimate_booking_sizes(feeds)).facts(
        countries, schemas.COUNTRY_COLUMNS
    )
    assert [len(shuffle_keys) for shuffle_keys in checkpointed] == [per_feed]
    assert (
        sum("country_code" in keys for keys in get_shuffle_keys(facts)) == per_feed - 1
    )
    assert collect_row_counts(facts) == collect_row_counts(
        build_facts(headers, countries, schemas.COUNTRY_COLUMNS)
    )
