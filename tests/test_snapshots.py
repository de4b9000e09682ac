"""Tests for the snapshot lifecycle, and for reports and natural language queries over stored snapshots."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from forwardbook.__main__ import REPORTS
from forwardbook.operators import reports, requests, sql_equivalents
from forwardbook.operators.bookings import build_facts
from forwardbook.plans import snapshots
from forwardbook.schemas import COUNTRY_COLUMNS, TAG_COLUMNS
from forwardbook.sources.store import (
    COUNTRY_FACTS,
    COUNTRY_SNAPSHOT,
    TAG_FACTS,
    TAG_SNAPSHOT,
    list_partitions,
    read_table,
    find_obsolete_paths,
    replace_partitions,
)
from tests.support import (
    assert_same_rows,
    list_data_files,
    generate_edge_case_feeds,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

TODAY = date(2026, 4, 24)
LAST_YEAR = date(2025, 4, 24)


def write_facts(spark, store, feeds):
    headers, countries, tags = feeds.frames(spark)
    for table, child_df, columns in [
        (COUNTRY_FACTS, countries, COUNTRY_COLUMNS),
        (TAG_FACTS, tags, TAG_COLUMNS),
    ]:
        replace_partitions(
            build_facts(headers, child_df, columns),
            list_partitions(spark, store, table),
            store,
            table,
        )


def sum_booking_value_by_date(spark, store, table=COUNTRY_SNAPSHOT):
    return dict(
        read_table(spark, store, table)
        .groupBy("snapshot_date")
        .sum("booking_value")
        .collect()
    )


@pytest.fixture(scope="module")
def hostile_store(spark, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("store"))
    write_facts(spark, store, generate_edge_case_feeds(seed=7))
    snapshots.run_snapshots(spark, store, TODAY)
    return store


def test_daily_job_builds_backfills_and_expires_snapshots(spark, store, seven_bookings):
    write_facts(spark, store, seven_bookings)
    counts = snapshots.run_snapshots(spark, store, TODAY)
    assert counts == {
        "acme": {"snapshot_a_rows": 4, "snapshot_b_rows": 5, "backfill_dates": 5}
    }
    columns = [
        "snapshot_date",
        "rdm",
        "country_code",
        "booking_fy",
        "departure_fy",
        "booking_value",
        "no_of_pax",
    ]
    assert collect_sorted_rows(
        read_table(spark, store, COUNTRY_SNAPSHOT), *columns
    ) == [
        (LAST_YEAR, 2, "KE", "2024-2025", "2024-2025", 250, 1),
        (LAST_YEAR, 3, "IN", "2024-2025", "2024-2025", 800, 2),
        (TODAY, 1, "IN", "2025-2026", "2025-2026", 500, 1),
        (TODAY, 3, "IN", "2025-2026", "2025-2026", 600, 2),
        (TODAY, 3, "KE", "2025-2026", "2025-2026", 400, 2),
        (TODAY, 24, "PE", "2024-2025", "2027-2028", 300, 3),
    ]
    assert sum_booking_value_by_date(spark, store, TAG_SNAPSHOT) == {
        TODAY: 2300,
        LAST_YEAR: 800,
    }

    # The run date is rebuilt with no tagged bookings left. Last year's snapshot already exists and is unchanged.
    for enquiry_no in (1, 3, 5):
        seven_bookings.cancel(enquiry_no, "2026-04-02", "2025-01-01")
    write_facts(spark, store, seven_bookings)
    assert snapshots.run_snapshots(spark, store, TODAY)["acme"]["backfill_dates"] == 4
    assert sum_booking_value_by_date(spark, store) == {TODAY: 500, LAST_YEAR: 1050}
    assert sum_booking_value_by_date(spark, store, TAG_SNAPSHOT) == {LAST_YEAR: 800}

    yesterday = date(2026, 4, 23)
    snapshots.run_snapshots(
        spark, store, yesterday, prior_years=0, keep_later_dates=True
    )
    assert set(sum_booking_value_by_date(spark, store)) == {yesterday, TODAY}


def test_expired_partitions_are_never_read_and_are_left_for_manual_cleanup(
    spark, store, hostile_store
):
    shutil.copytree(hostile_store, store)
    assert find_obsolete_paths(spark, store).isEmpty()
    expired_files = list_data_files(store, "SnapshotDate") - list_data_files(
        store, str(TODAY)
    )
    for file in expired_files:
        file.write_text("Corrupt content, made up for this test")
    Path(
        store, COUNTRY_SNAPSHOT.name, "tenant_id=plain", "SnapshotDate=2020-02-30"
    ).mkdir()

    for _ in range(2):
        snapshots.run_snapshots(spark, store, TODAY, prior_years=0)
    totals = collect_sorted_rows(snapshots.compute_snapshot_totals(spark, store), "*")
    assert {row[1] for row in totals} == {TODAY}
    folders = {
        Path(row.path.removeprefix("file:"))
        for row in find_obsolete_paths(spark, store).collect()
    }
    assert folders == {file.parent for file in expired_files}

    for folder in folders:
        shutil.rmtree(folder)
    assert find_obsolete_paths(spark, store).isEmpty()
    assert (
        collect_sorted_rows(snapshots.compute_snapshot_totals(spark, store), "*")
        == totals
    )
    snapshots.run_snapshots(spark, store, TODAY, prior_years=1)
    assert set(sum_booking_value_by_date(spark, store)) == {TODAY, LAST_YEAR}


def test_resumed_backfill_matches_per_date_snapshots(
    spark, store, hostile_dir, monkeypatch
):
    write_facts(spark, store, generate_edge_case_feeds(seed=7))
    tenants = ["", "0042", "a b/c=d", "plain", "idle"]
    days = [date(2026, 3, 29) + timedelta(days=offset) for offset in range(6)]

    snapshots.backfill(spark, store, tenants, days[1], days[2], enabled=True)
    existing_files = list_data_files(store, "SnapshotDate")
    # From here on, force the non-broadcast join path for the dates to write.
    monkeypatch.setattr(snapshots, "BROADCAST_ROW_LIMIT", 0)
    facts = read_table(spark, store, COUNTRY_FACTS).filter(col("enquiry_no") < 20)
    snapshots.refresh_snapshot(facts, store, COUNTRY_SNAPSHOT, [days[3]])

    actions = snapshots.backfill(
        spark, store, tenants, days[0], days[-1], enabled=True, days_per_step=4
    )
    assert collect_sorted_rows(actions, "*") == [
        (tenant, day, "skipped" if day in days[1:3] else "built")
        for tenant in tenants[:-1]
        for day in days
    ]
    assert existing_files <= list_data_files(store)
    for table, source in [
        (COUNTRY_SNAPSHOT, "country_facts"),
        (TAG_SNAPSHOT, "tagged_facts"),
    ]:
        subquery = sql_equivalents.snapshot_sql(
            source, [str(day) for day in days], with_tag=table == TAG_SNAPSHOT
        )
        expected = run_sql(
            f"{sql_equivalents.FEEDS} SELECT * FROM {subquery}", hostile_dir
        )
        assert_same_rows(read_table(spark, store, table).toArrow(), expected)


def test_snapshot_files_are_sorted_in_report_order(hostile_store):
    for table in [COUNTRY_SNAPSHOT, TAG_SNAPSHOT]:
        files = list_data_files(f"{hostile_store}/{table.name}")
        assert files
        for file in files:
            rows = pq.ParquetFile(file).read(table.row_order).to_pylist()
            sort_keys = [
                [(value is not None, value) for value in row.values()] for row in rows
            ]
            assert sort_keys == sorted(sort_keys)


def test_backfill_validates_arguments(spark, store):
    assert snapshots.backfill(spark, store, ["acme"], LAST_YEAR, TODAY) is None
    with pytest.raises(ValueError, match="after its end"):
        snapshots.backfill(spark, store, ["acme"], TODAY, LAST_YEAR, enabled=True)
    with pytest.raises(ValueError, match="after its end"):
        snapshots.missing_snapshot_dates(spark, store, TODAY, LAST_YEAR)
    with pytest.raises(ValueError, match="Unknown tenant"):
        snapshots.backfill(
            spark, store, ["acme"], LAST_YEAR, TODAY, enabled=True, tenant_id="other"
        )
    assert snapshots.backfill(
        spark, store, ["acme"], LAST_YEAR, TODAY, enabled=True
    ).isEmpty()
    assert not Path(store).exists()


def test_yoy_grids_match_hand_calculated_values(spark, tmp_path, seven_bookings):
    data_dir = seven_bookings.write(tmp_path)
    grid = reports.yoy_overall(spark, data_dir).select(
        "row_label", "rdm_1", "rdm_2", "rdm_3", "rdm_4", "rdm_24"
    )
    assert [tuple(row) for row in grid.collect()] == [
        ("2026-04-24", 500, 0, 1000, 0, 300),
        ("2025-04-24", 0, 250, 800, 0, 0),
        ("Variance £", 500, -250, 200, 0, 300),
        ("Variance %", None, -100, 25, None, None),
    ]

    grid = reports.yoy_by_country(spark, data_dir, top=1).collect()
    assert [(row.country_name, row.row_order) for row in grid] == [
        (name, order) for name in ["India", "Others"] for order in [1, 2, 3, 4]
    ]
    assert [sum(row[-24:]) for row in grid if row.row_order < 3] == [
        1100,
        800,
        700,
        250,
    ]


def test_tenant_with_missing_snapshot_is_not_reported_as_zero(
    spark, store, seven_bookings, caplog
):
    seven_bookings.save(
        1, "2026-04-01", "2025-01-01", "2026-06-01", {"IN": 800}, tenant="failed"
    )
    seven_bookings.save(
        1, "2026-04-01", "2025-01-01", "2025-06-01", {"IN": 70}, tenant="sold_out"
    )
    seven_bookings.save(
        1, "2026-04-01", "2020-01-01", "2020-06-01", {"IN": 5}, tenant="dormant"
    )
    write_facts(spark, store, seven_bookings)
    dates_by_tenant = dict.fromkeys(
        ["acme", "sold_out", "dormant"], [TODAY, LAST_YEAR]
    ) | {"failed": [LAST_YEAR]}
    snapshots.run_snapshots(spark, store, TODAY, due=dates_by_tenant)

    grid = reports.yoy_overall(spark, store, from_store=True).filter(
        col("row_order") <= 2
    )
    assert collect_sorted_rows(grid, "tenant_id", "rdm_3") == [
        ("acme", 800),
        ("acme", 1000),
        ("sold_out", 0),
        ("sold_out", 70),
    ]
    assert "['failed'], which the report leaves out" in caplog.text
    with pytest.raises(ValueError, match="no snapshot .* of .'failed'."):
        reports.yoy_overall(
            spark,
            store,
            selection=reports.Selection(tenants=("acme", "failed")),
            from_store=True,
        )

    reports.publish_grids(spark, store, list(dates_by_tenant))
    assert collect_sorted_rows(
        reports.publish_grids(spark, store, ["acme", "failed", "dormant"], top=1), "*"
    ) == [
        ("acme", "by_country", None, "published", 8, 1800, 1050),
        ("acme", "by_country", "Family", "published", 8, 1300, 800),
        ("acme", "by_country", "Riding", "published", 8, 1000, 0),
        ("acme", "overall", None, "published", 4, 1800, 1050),
        ("acme", "overall", "Family", "published", 4, 1300, 800),
        ("acme", "overall", "Riding", "published", 4, 1000, 0),
        ("dormant", None, None, "empty", None, None, None),
        ("failed", None, None, "not_built", None, None, None),
    ]
    assert list_data_files(f"{store}/reports") == list_data_files(
        f"{store}/reports", "tenant_id=acme"
    )


def test_reports_reject_invalid_arguments(spark, hostile_dir, hostile_store):
    with pytest.raises(ValueError, match="no snapshot for 2026-04-25"):
        reports.yoy_overall(spark, hostile_store, date(2026, 4, 25), from_store=True)
    for report in [reports.yoy_for_tag, reports.yoy_by_country_for_tag]:
        with pytest.raises(ValueError, match="across tags"):
            report(spark, hostile_dir, selection=reports.LEADING_THEMES)
        with pytest.raises(ValueError, match="needs a tag"):
            report(spark, hostile_dir, selection=reports.NO_FILTER)
    with pytest.raises(ValueError, match="Unknown measure"):
        reports.yoy_overall(spark, hostile_dir, measure="margin")


@pytest.mark.parametrize(
    "report",
    [*REPORTS.values(), reports.yoy_for_tag, reports.yoy_booking_month_filtered],
)
def test_reports_from_store_match_reports_from_feeds(
    spark, hostile_store, hostile_dir, report
):
    expected = run_sql(getattr(sql_equivalents, report.__name__.upper()), hostile_dir)
    assert_same_rows(report(spark, hostile_store, from_store=True).toArrow(), expected)


def test_reports_use_pruning_and_predicate_pushdown(
    spark, hostile_store, hostile_dir, capsys
):
    report_filter = reports.Selection(
        tenants=("0042",), country_codes=("XVE",), tags=("Wildlife",)
    )
    report = reports.yoy_overall(
        spark, hostile_store, selection=report_filter, from_store=True
    )
    folders = {file.split("/")[-2] for file in report.inputFiles()}
    assert folders == {f"SnapshotDate={day}" for day in (TODAY, LAST_YEAR)}
    assert "EqualTo(tag_name,Wildlife)" in get_physical_plan(report, capsys)

    plan = get_physical_plan(
        reports.yoy_overall(spark, hostile_dir, selection=report_filter), capsys
    )
    assert plan.count("EqualTo(tenant_id,0042)") == 3
    assert "EqualTo(country_code,XVE)" in plan
    assert "client_code" not in plan
    assert "country_name" not in plan


@pytest.mark.parametrize("broadcast_limit", [1_000_000, 0])
def test_answers_natural_language_questions(
    spark, store, seven_bookings, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(requests, "BROADCAST_ROW_LIMIT", broadcast_limit)
    seven_bookings.save(
        10,
        "2026-04-01",
        "2022-01-01",
        "2022-06-01",
        dict.fromkeys(["IS", "IT", "ME", "TO", "CAN"], 1),
    )
    seven_bookings.save(
        8, "2026-04-01", "2026-01-01", "2026-05-01", {"PG": 70, "GN": 9}
    )
    seven_bookings.save(
        9, "2026-04-01", "2022-01-01", "2022-06-01", {"IN": 5}, ["Skiing"]
    )
    write_facts(spark, store, seven_bookings)
    snapshots.run_snapshots(spark, store, TODAY)

    # These questions are synthetic test data.
    expected = {
        "What is our position?": [("ok", None, 1879, 1050)],
        "How many passengers for india over the next 2 months?": [("ok", None, 1, 0)],
        "Value for Kenya and PE": [("ok", None, 700, 250)],
        "Sales to Papua New Guinea": [("ok", None, 70, 0)],
        "Family GRP trips to India": [("ok", None, 0, 0)],
        "Skiing sales": [("ok", None, 0, 0)],
        "Family bookings by country": [
            ("ok", "IN", 600, 800),
            ("ok", "KE", 400, 0),
            ("ok", "PE", 300, 0),
        ],
        "Compare Family and Riding, per tag": [
            ("ok", "Family", 1300, 800),
            ("ok", "Riding", 1000, 0),
        ],
        "Sales to Kenya by departure month": [
            ("ok", "2026-05", 0, 250),
            ("ok", "2026-06", 400, 0),
        ],
        "Revenue by tour type": [("ok", "FIT", 1579, 1050), ("ok", "GRP", 300, 0)],
        "Give me departure months where India is below 10% of last year": [
            ("ok", "2026-06", 600, 800)
        ],
        "Which months is India more than 25.5% down?": [("ok", None, None, None)],
        "Total for Family and Riding": [("several_tags", None, None, None)],
        "Sales in Peru": [("ok", None, 300, 0)],
        "Show me how it is looking to Peru": [("ok", None, 300, 0)],
        "Sales in IN": [("ok", None, 1100, 800)],
        "How is it looking for IS?": [("ok", None, 0, 0)],
        "SALES FOR PERU": [("ok", None, 300, 0)],
        "Sales this month": [("ok", None, 500, 0)],
        "Horseback turnover for the far south": [("ok", None, 400, 0)],
        "SALES IN PERU": [("not_understood", None, None, None)],
        "Can we have sales for Peru": [("not_understood", None, None, None)],
        "Sales last month": [("not_understood", None, None, None)],
        "How many bookings do we have?": [("not_understood", None, None, None)],
        "Sales and passengers": [("not_understood", None, None, None)],
        "Sales to Atlantis": [("not_understood", None, None, None)],
        "Sales not to India": [("ok", None, 779, 250)],
        "Sales not tagged Family": [("ok", None, 579, 250)],
        "Sales except Family, not India": [("ok", None, 79, 250)],
        "Sales by country except India or Papua New Guinea and Guinea": [
            ("ok", "KE", 400, 250),
            ("ok", "PE", 300, 0),
        ],
        "Sales by tag except Riding": [("ok", "Family", 1300, 800)],
        "Sales for the far south, not Peru, not next month": [("ok", None, 400, 0)],
        "Sales for India, not India": [("ok", None, 0, 0)],
        "Family sales, not Riding": [("several_tags", None, None, None)],
        "Sales not by month": [("not_understood", None, None, None)],
        "Sales for Kenya or Peru": [("ok", None, 700, 250)],
        "Sales for GRP or Riding": [("not_understood", None, None, None)],
        "FIT versus GRP": [("ok", "FIT", 1579, 1050), ("ok", "GRP", 300, 0)],
        "Sales this month vs next month": [
            ("ok", "2026-04", 500, 0),
            ("ok", "2026-05", 79, 250),
        ],
        "Kenya versus last year": [("ok", None, 400, 250)],
        "Sales over the next 30 months": [("not_understood", None, None, None)],
        "Sales to India and Kenya by month and by country": [
            ("ok", "IN | 2026-04", 500, 0),
            ("ok", "IN | 2026-06", 600, 800),
            ("ok", "KE | 2026-05", 0, 250),
            ("ok", "KE | 2026-06", 400, 0),
        ],
        "Sales to Kenya by month and by tag": [
            ("ok", "2026-06 | Family", 400, 0),
            ("ok", "2026-06 | Riding", 400, 0),
        ],
        "?": [("not_understood", None, None, None)],
        None: [("not_understood", None, None, None)],
    }
    questions = spark.createDataFrame(
        [(i, "acme", question) for i, question in enumerate(expected)]
        + [(-1, "nobody", "Sales")] * 2,
        ["question_id", "tenant_id", "question"],
    )
    expected["Sales"] = [("not_built", None, None, None)]
    glossary = spark.createDataFrame(
        [
            ("Far South", "country_code", ["KE", "PE"]),
            ("horseback", "tag_name", ["Riding"]),
            ("turnover", "measure", ["booking_value"]),
        ],
        ["phrase", "kind", "meanings"],
    )
    answers = {}
    columns = ["question", "status", "item", "current_total", "prior_total"]
    for question, *answer in collect_sorted_rows(
        requests.answer_questions(questions, store, glossary=glossary), *columns
    ):
        answers.setdefault(question, []).append(tuple(answer))
    assert answers == expected
