"""A backfill generates only the requested dates, with each date's rows in the output file's sort order."""

from datetime import date

from forwardbook.plans.snapshots import explode_spans_to_days

SPAN_SCHEMA = "tenant_id string, departure_month date, country_code string, from_date date, to_date date"


def test_explodes_spans_to_requested_dates_in_file_sort_order(spark):
    start_date = date(2026, 1, 25)
    end_date = date(2026, 2, 20)
    spans = [
        ("acme", date(2026, month, 1), country, date(2026, 1, 27), date(2026, 2, 10))
        for month in (6, 4, 5)
        for country in ("PE", "IN", "KE")
    ]
    dates_in_span = [
        date(2026, 1, 27),
        date(2026, 2, 1),
        date(2026, 2, 2),
        date(2026, 2, 10),
    ]
    requested = {
        ("acme", day): 9
        for day in [date(2026, 1, 26), *dates_in_span, date(2026, 2, 11)]
    }

    rows_by_date = {}
    for row in explode_spans_to_days(
        spark.createDataFrame(spans, SPAN_SCHEMA), requested, start_date, end_date
    ).collect():
        rows_by_date.setdefault(row.snapshot_date, []).append(
            (row.rdm, row.country_code)
        )
    assert rows_by_date == {
        day: [
            (month - day.month + 1, country)
            for month in (4, 5, 6)
            for country in ("IN", "KE", "PE")
        ]
        for day in dates_in_span
    }
