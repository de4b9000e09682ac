"""Check each report against hand-calculated results for a small booking history."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col, dayofmonth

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
from forwardbook.plans import snapshots
from forwardbook.sources import extracts
from forwardbook.sources.store import COUNTRY_SNAPSHOT, TAG_SNAPSHOT
from tests.support import FeedBuilder, parse_utc_timestamp, collect_sorted_rows

TODAY = date(2026, 4, 24)
LAST_YEAR = date(2025, 4, 24)


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    feeds = FeedBuilder()
    # June 2025 departures: after the snapshot date, booking 1 increases in value, 2 is cancelled and 3 is created.
    feeds.save(
        1, "2025-01-10", "2025-01-10", "2025-06-20", {"IN": 800}, ["Family"], pax=2
    )
    feeds.save(2, "2025-02-01", "2025-02-01", "2025-06-05", {"KE": 200})
    feeds.save(
        1, "2025-05-05", "2025-01-10", "2025-06-20", {"IN": 900}, ["Family"], pax=2
    )
    feeds.save(
        3,
        "2025-05-10",
        "2025-05-10",
        "2025-06-25",
        {"IN": 450, "PE": 100},
        tour_type="GRP",
    )
    feeds.cancel(2, "2025-05-20", "2025-02-01")
    # This year: booking 4 is resent unchanged, then increases in value and moves to another booking month.
    quote_dates = {
        "enquiry_date": date(2026, 1, 5),
        "converted_to_quote_date": date(2026, 1, 7),
    }
    feeds.save(
        4,
        "2026-01-15",
        "2026-01-15",
        "2026-06-10",
        {"IN": 300, "KE": 100},
        ["Family", "Riding"],
        **quote_dates,
    )
    feeds.save(
        4,
        "2026-02-01",
        "2026-01-15",
        "2026-06-10",
        {"IN": 300, "KE": 100},
        ["Family", "Riding"],
        **quote_dates,
    )
    feeds.save(
        4,
        "2026-04-10",
        "2026-02-15",
        "2026-06-10",
        {"IN": 500, "KE": 100},
        ["Family", "Riding"],
        **quote_dates,
    )
    feeds.save(
        6, "2026-04-20", "2026-04-20", "2026-05-01", {"KE": 70}, ["Family", "Family"]
    )
    feeds.save(
        7, "2026-04-21", None, "2026-09-01", {"IN": 10}, enquiry_date=date(2026, 1, 20)
    )
    feeds.save(0, "2026-04-21", "2026-04-21", "2026-09-01", {"IN": 10})
    # Booking 5 arrives 51 days late, has already departed, and its country value does not match its header value.
    feeds.save(
        5, "2026-03-01", "2026-03-01", "2026-04-05", {"PE": 50}, booking_value=60
    )
    feeds.add(
        "run_log",
        tenant_id="acme",
        process_name="fact",
        last_run_datetime=parse_utc_timestamp("2026-04-01"),
    )
    report_requests = [
        {},
        {"measure_name": "pax", "months_ahead": 2},
        {"country_code": "KE", "tag_names": ["Riding", None, "Riding"]},
        {"tag_names": ["Family", "Riding"]},
        {"months_ahead": 25},
    ]
    for request_id, parameters in enumerate(report_requests):
        feeds.add(
            "report_requests", request_id=request_id, tenant_id="acme", **parameters
        )
    for table, day, has_data in [
        (COUNTRY_SNAPSHOT, "2026-03-24", True),
        (COUNTRY_SNAPSHOT, "2025-03-25", True),
        (TAG_SNAPSHOT, "2025-03-25", True),
        (TAG_SNAPSHOT, "2026-04-25", False),
        (TAG_SNAPSHOT, "2026-02-30", True),
    ]:
        entry = {
            "table_name": table.name,
            "entry_name": f"SnapshotDate={day}",
            "has_data": has_data,
        }
        feeds.add("snapshot_folders", tenant_id="acme", is_folder=True, **entry)
    return feeds.write(tmp_path_factory.mktemp("history"))


# Each case is (job, space-separated columns to compare, expected rows).
CASES = {
    "validate_headers": (
        validation.validate_headers,
        "status enquiry_no",
        [
            ("bad_key", 0),
            ("cancellation", 2),
            *[("ok", n) for n in (1, 1, 2, 3, 4, 4, 4, 5, 6)],
            ("unconverted", 7),
        ],
    ),
    "rejected_rows": (
        validation.rejected_rows,
        "feed enquiry_no reason",
        [("header", 0, "bad_key"), ("tag", 6, "duplicate_tag")],
    ),
    "change_counts": (
        changes.change_counts,
        "change_date inserted unchanged replaced moved deleted",
        [
            (date(2025, 1, 10), 1, 0, 0, 0, 0),
            (date(2025, 2, 1), 1, 0, 0, 0, 0),
            (date(2025, 5, 5), 0, 0, 1, 0, 0),
            (date(2025, 5, 10), 1, 0, 0, 0, 0),
            (date(2025, 5, 20), 0, 0, 0, 0, 1),
            (date(2026, 1, 15), 1, 0, 0, 0, 0),
            (date(2026, 2, 1), 0, 1, 0, 0, 0),
            (date(2026, 3, 1), 1, 0, 0, 0, 0),
            (date(2026, 4, 10), 0, 0, 0, 1, 0),
            (date(2026, 4, 20), 1, 0, 0, 0, 0),
        ],
    ),
    "top_countries": (
        reports.top_countries,
        "country_rank country_name current_value prior_value combined_value",
        [(1, "India", 500, 900, 1400), (2, "Kenya", 170, 0, 170)],
    ),
    "tag_breakdown": (
        reports.tag_breakdown,
        "tag_name current_value prior_value current_pax prior_pax",
        [("Family", 670, 900, 3, 2), ("Riding", 600, 0, 2, 0)],
    ),
    "yoy_filtered_pax": (
        partial(
            reports.yoy_filtered_pax,
            selection=reports.Selection(
                tour_types=("FIT",), country_codes=("IN", "PE")
            ),
        ),
        "row_order rdm_2 rdm_3",
        [(1, 0, 1), (2, 0, 2), (3, 0, -1), (4, None, -50)],
    ),
    "yoy_price_volume": (
        reports.yoy_price_volume,
        "country_code volume_effect price_effect",
        [("IN", -450, 50), ("KE", 170, 0)],
    ),
    "yoy_client_retention": (
        insights.yoy_client_retention,
        "segment clients current_value prior_value",
        [("retained", 1, 670, 900)],
    ),
    "yoy_report_requests": (
        requests.yoy_report_requests,
        "request_id status current_total prior_total",
        [
            (0, "ok", 670, 900),
            (1, "ok", 1, 0),
            (2, "ok", 100, 0),
            (3, "several_tags", None, None),
        ]
        + [(4, "invalid", None, None)],
    ),
    "country_name_history": (
        bookings.country_name_history,
        "country_code country_name versions is_latest",
        [("IN", "India", 6, True), ("KE", "Kenya", 5, True), ("PE", "Peru", 2, True)],
    ),
    "snapshot_inventory": (
        snapshots.snapshot_inventory,
        "snapshot_date has_a has_b",
        [(date(2025, 3, 25), True, True), (date(2026, 3, 24), True, False)],
    ),
    "retention_plan": (
        snapshots.retention_plan,
        "snapshot_date action",
        [(None, "ignore"), *[(date(2025, 3, 25), "keep")] * 2]
        + [(date(2026, 3, 24), "delete"), (date(2026, 4, 25), "delete")],
    ),
    "snapshot_views": (
        partial(snapshots.snapshot_views, tag="Riding"),
        "scope departure_fy tour_type booking_value no_of_pax",
        [("all", "2025-2026", "FIT", 670, 3), ("tag", "2025-2026", "FIT", 600, 2)],
    ),
    "validation_counts": (
        validation.validation_counts,
        "feed rows_in rows_valid rows_rejected rows_dropped",
        [("country", 15, 13, 0, 2), ("header", 12, 10, 1, 1), ("tag", 10, 9, 1, 0)],
    ),
    "booking_history": (
        changes.booking_history,
        "enquiry_no opened_by closed_by booking_value",
        [
            (1, "A", "C", 800),
            (1, "C", None, 900),
            (2, "A", "E", 200),
            (3, "A", None, 550),
            (4, "A", "D", 400),
            (4, "D", None, 600),
            (5, "A", None, 60),
            (6, "A", None, 70),
        ],
    ),
    "amendment_fields": (
        changes.amendment_fields,
        "change_month field_name amendments",
        [
            ("2025-05", "booking_value", 1),
            ("2026-04", "booking_date", 1),
            ("2026-04", "booking_value", 1),
        ],
    ),
    "touched_partitions": (
        changes.touched_partitions,
        "booking_month inserted moved_in moved_out bookings_after emptied",
        [
            ("2026-01", 0, 0, 1, 0, True),
            ("2026-02", 0, 1, 0, 1, False),
            ("2026-04", 1, 0, 0, 1, False),
        ],
    ),
    "position_movement": (
        positions.position_movement,
        "movement bookings opening_value closing_value net_change",
        [
            ("added", 1, 0, 70, 70),
            ("amended", 1, 400, 600, 200),
            ("departed", 1, 50, 0, -50),
        ],
    ),
    "snapshot_restatement": (
        positions.snapshot_restatement,
        "snapshot_date rdm known_value rebuilt_value restated_by known_bookings rebuilt_bookings",
        [(LAST_YEAR, 3, 1000, 900, -100, 2, 1)],
    ),
    "tag_overlap": (
        positions.tag_overlap,
        "tag_a tag_b shared_value jaccard",
        [("Family", "Riding", 600, 0.5)],
    ),
    "split_audit": (
        bookings.split_audit,
        "enquiry_no finding header_value country_value",
        [(5, "country_value", 60, 50)],
    ),
    "enquiry_funnel": (
        insights.enquiry_funnel,
        "enquiry_month enquiries quoted booked live conversion_pct mean_days_to_book",
        [(None, 5, 0, 5, 4, 100, None), ("2026-01", 2, 1, 1, 1, 50, 41)],
    ),
    "cancellation_rates": (
        insights.cancellation_rates,
        "booking_fy tour_type bookings cancelled lost_value cancelled_pct",
        [
            ("2024-2025", "FIT", 2, 1, 200, 50),
            ("2024-2025", "GRP", 1, 0, 0, 0),
            ("2025-2026", "FIT", 3, 0, 0, 0),
        ],
    ),
    # India's value for last June grew from 900 to 1,350, so this June gets a pickup factor of 1.5.
    "final_value_forecast": (
        models.final_value_forecast,
        "country_code rdm current_value pickup_factor forecast_value",
        [("IN", 3, 500, 1.5, 750), ("KE", 2, 70, 1, 70), ("KE", 3, 100, 1.5, 150)],
    ),
    # Peru had no open bookings a year ago, but its final value of 100 still adds to India's forecast error of 450.
    "forecast_backtest": (
        models.forecast_backtest,
        "rdm forecast_value final_value forecast_error_pct",
        [(3, 900, 1450, pytest.approx(100 * 550 / 1450))],
    ),
    "yoy_shortfall": (
        reports.yoy_shortfall,
        "country_code departure_month current_value prior_value",
        [("IN", "2026-06", 500, 900)],
    ),
    "yoy_by_tour": (
        reports.yoy_by_tour,
        "tour_type tour_generic_code current_value prior_value",
        [(None, None, 670, 900), ("FIT", None, 670, 900), ("FIT", "G1", 670, 900)],
    ),
    "yoy_by_financial_year": (
        reports.yoy_by_financial_year,
        "booking_fy_offset departure_fy_offset current_value variance_value",
        [(0, 0, 670, -230)],
    ),
    "yoy_any_tags": (
        partial(
            reports.yoy_any_tags, selection=reports.Selection(tags=("Family", "Riding"))
        ),
        "rdm current_value prior_value",
        [(2, 70, 0), (3, 600, 900)],
    ),
    "yoy_by_booking_month": (
        reports.yoy_by_booking_month,
        "booking_month_no departure_month_no current_value prior_value",
        [(6, 11, 0, 900), (7, 11, 600, 0), (8, 9, 50, 0), (9, 10, 70, 0)],
    ),
    "yoy_as_known": (
        reports.yoy_as_known,
        "country_code rdm current_value prior_value",
        [("IN", 3, 500, 800), ("KE", 2, 70, 0), ("KE", 3, 100, 200)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, history_dir, name):
    job, columns, expected = CASES[name]
    assert collect_sorted_rows(job(spark, history_dir), *columns.split()) == expected


def test_processes_without_runs_get_default_watermark(spark, history_dir):
    watermarks = (
        extracts.last_run_marks(spark, history_dir)
        .toArrow()
        .sort_by("process_name")
        .to_pylist()
    )
    assert [(row["process_name"], row["mark"], row["runs"]) for row in watermarks] == [
        ("fact", parse_utc_timestamp("2026-04-01"), 1),
        ("recon", parse_utc_timestamp("1900-01-01"), 0),
        ("snapshot", parse_utc_timestamp("1900-01-01"), 0),
    ]


def test_booking_is_open_from_booking_date_through_departure_date(spark, history_dir):
    days = [date(2026, 4, day) for day in (5, 6, 20)]
    history = positions.open_book_history(spark, history_dir).filter(
        col("snapshot_date").isin(days)
    )
    assert collect_sorted_rows(
        history, dayofmonth("snapshot_date"), "rdm", "bookings", "booking_value"
    ) == [
        (5, 1, 1, 50),
        (5, 3, 1, 600),
        (6, 3, 1, 600),
        (20, 2, 1, 70),
        (20, 3, 1, 600),
    ]


def test_detects_single_late_arrival(spark, history_dir):
    late_df = validation.late_arrivals(spark, history_dir).filter(col("late_rows") > 0)
    assert collect_sorted_rows(
        late_df, "change_month", "late_rows", "over_a_week", "longest_delay_hours"
    ) == [("2026-03", 1, 1, 1224)]


def test_june_booking_pace_lags_prior_year_by_one_month(spark, history_dir):
    june_pace = positions.booking_pace(spark, history_dir).filter(
        col("departure_month") == "2026-06"
    )
    curve = collect_sorted_rows(
        june_pace, "months_out", "booked_value", "prior_booked_value"
    )
    assert curve[1:7] == [
        (2, 600, 1450),
        (3, 600, 900),
        (4, 600, 900),
        (5, 600, 900),
        (6, 0, 900),
        (7, 0, 0),
    ]


def test_multi_year_report_compares_each_year_with_prior_year(spark, history_dir):
    yearly_df = reports.yoy_multi_year(spark, history_dir).filter(
        col("booking_value") != 0
    )
    assert collect_sorted_rows(
        yearly_df,
        "snapshot_date",
        "rdm",
        "booking_value",
        "no_of_pax",
        "variance_value",
    ) == [
        (LAST_YEAR, 3, 900, 2, 900),
        (TODAY, 2, 70, 1, 70),
        (TODAY, 3, 600, 2, -300),
    ]


def test_window_trend_increases_on_booking_date(spark, history_dir):
    kenya_trend = reports.yoy_window_trend(spark, history_dir).filter(
        col("country_code") == "KE"
    )
    assert [
        value
        for _, value in collect_sorted_rows(
            kenya_trend, "snapshot_date", "current_value"
        )
    ] == [100] * 26 + [170] * 5
