"""Each job returns the same rows as its SQL equivalent, on both sample and edge-case data."""

import pytest

from forwardbook.operators import (
    bookings,
    changes,
    insights,
    models,
    positions,
    reports,
    requests,
    validation,
)
from forwardbook.operators import sql_equivalents as operators_sql
from forwardbook.plans import fact_load, snapshots
from forwardbook.plans import sql_equivalents as plans_sql
from forwardbook.sources import extracts
from forwardbook.sources import sql_equivalents as sources_sql
from tests.support import assert_same_rows, get_physical_plan, run_sql

SQL_BY_OPERATOR = {
    validation.validate_headers: operators_sql.VALIDATE_HEADERS,
    validation.rejected_rows: operators_sql.REJECTED_ROWS,
    validation.validation_counts: operators_sql.VALIDATION_COUNTS,
    validation.late_arrivals: operators_sql.LATE_ARRIVALS,
    bookings.current_bookings: operators_sql.CURRENT_BOOKINGS,
    bookings.assemble_bookings: operators_sql.ASSEMBLE_BOOKINGS,
    bookings.booking_fingerprint: operators_sql.BOOKING_FINGERPRINT,
    bookings.fact_countries: operators_sql.FACT_COUNTRIES,
    bookings.fact_tags: operators_sql.FACT_TAGS,
    bookings.split_audit: operators_sql.SPLIT_AUDIT,
    bookings.country_name_history: operators_sql.COUNTRY_NAME_HISTORY,
    changes.classify_changes: operators_sql.CLASSIFY_CHANGES,
    changes.change_counts: operators_sql.CHANGE_COUNTS,
    changes.booking_history: operators_sql.BOOKING_HISTORY,
    changes.amendment_fields: operators_sql.AMENDMENT_FIELDS,
    changes.touched_partitions: operators_sql.TOUCHED_PARTITIONS,
    positions.open_bookings: operators_sql.OPEN_BOOKINGS,
    positions.open_book_history: operators_sql.OPEN_BOOK_HISTORY,
    positions.snapshot_restatement: operators_sql.SNAPSHOT_RESTATEMENT,
    positions.position_movement: operators_sql.POSITION_MOVEMENT,
    positions.booking_pace: operators_sql.BOOKING_PACE,
    positions.tag_overlap: operators_sql.TAG_OVERLAP,
    reports.yoy_overall: operators_sql.YOY_OVERALL,
    reports.yoy_for_tag: operators_sql.YOY_FOR_TAG,
    reports.yoy_filtered_pax: operators_sql.YOY_FILTERED_PAX,
    reports.yoy_by_country: operators_sql.YOY_BY_COUNTRY,
    reports.yoy_by_country_for_tag: operators_sql.YOY_BY_COUNTRY_FOR_TAG,
    reports.top_countries: operators_sql.TOP_COUNTRIES,
    reports.yoy_multi_year: operators_sql.YOY_MULTI_YEAR,
    reports.yoy_shortfall: operators_sql.YOY_SHORTFALL,
    reports.yoy_price_volume: operators_sql.YOY_PRICE_VOLUME,
    reports.yoy_by_tour: operators_sql.YOY_BY_TOUR,
    reports.yoy_by_financial_year: operators_sql.YOY_BY_FINANCIAL_YEAR,
    reports.tag_breakdown: operators_sql.TAG_BREAKDOWN,
    reports.yoy_any_tags: operators_sql.YOY_ANY_TAGS,
    reports.yoy_by_booking_month: operators_sql.YOY_BY_BOOKING_MONTH,
    reports.yoy_booking_month_filtered: operators_sql.YOY_BOOKING_MONTH_FILTERED,
    reports.yoy_window_trend: operators_sql.YOY_WINDOW_TREND,
    reports.yoy_as_known: operators_sql.YOY_AS_KNOWN,
    requests.yoy_report_requests: operators_sql.YOY_REPORT_REQUESTS,
    insights.enquiry_funnel: operators_sql.ENQUIRY_FUNNEL,
    insights.cancellation_rates: operators_sql.CANCELLATION_RATES,
    insights.yoy_client_retention: operators_sql.YOY_CLIENT_RETENTION,
    models.final_value_forecast: operators_sql.FINAL_VALUE_FORECAST,
    models.forecast_backtest: operators_sql.FORECAST_BACKTEST,
    extracts.last_run_marks: sources_sql.LAST_RUN_MARKS,
    extracts.extract_feeds: sources_sql.EXTRACT_FEEDS,
    extracts.recon_mode_extract: sources_sql.RECON_MODE_EXTRACT,
    fact_load.raw_feed_load: plans_sql.RAW_FEED_LOAD,
    extracts.conform_feeds: sources_sql.CONFORM_FEEDS,
    fact_load.initial_fact_load: plans_sql.INITIAL_FACT_LOAD,
    snapshots.snapshot_country: plans_sql.SNAPSHOT_COUNTRY,
    snapshots.snapshot_country_tag: plans_sql.SNAPSHOT_COUNTRY_TAG,
    snapshots.snapshot_views: plans_sql.SNAPSHOT_VIEWS,
    snapshots.snapshot_inventory: plans_sql.SNAPSHOT_INVENTORY,
    snapshots.missing_snapshot_dates: plans_sql.MISSING_SNAPSHOT_DATES,
    snapshots.retention_plan: plans_sql.RETENTION_PLAN,
}


@pytest.mark.parametrize("data", ["small_dir", "hostile_dir"])
@pytest.mark.parametrize("job", SQL_BY_OPERATOR)
def test_job_matches_sql_equivalent(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(SQL_BY_OPERATOR[job], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "job", [job for job in SQL_BY_OPERATOR if ".operators." in job.__module__]
)
def test_plan_avoids_single_partition_cross_joins_and_python_udfs(
    spark, hostile_dir, capsys, job
):
    plan = get_physical_plan(job(spark, hostile_dir), capsys)
    for operator in [
        "SinglePartition",
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
    ]:
        assert operator not in plan


def test_late_arrivals_do_not_depend_on_block_size(spark, small_dir):
    expected = run_sql(operators_sql.LATE_ARRIVALS, small_dir)
    assert_same_rows(
        validation.late_arrivals(spark, small_dir, block_size=7).toArrow(), expected
    )


def test_report_requests_match_sql_above_broadcast_limit(
    spark, hostile_dir, monkeypatch
):
    monkeypatch.setattr(requests, "BROADCAST_ROW_LIMIT", 0)
    expected = run_sql(operators_sql.YOY_REPORT_REQUESTS, hostile_dir)
    assert_same_rows(
        requests.yoy_report_requests(spark, hostile_dir).toArrow(), expected
    )
