"""Tests for sketches against exact results, iterative jobs against brute force, and models on held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from forwardbook.operators import insights, models
from forwardbook.operators.sql_equivalents import FEEDS, SIX_YEARS, open_rows_sql
from tests.support import FeedBuilder, collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_live_rows(data_dir):
    return run_sql(f"{FEEDS} SELECT * FROM live", data_dir).to_pylist()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        f"""{FEEDS}
        SELECT tenant_id, snapshot_date, CASE grouping(country_code) WHEN 1 THEN 'tenant' ELSE 'country' END,
            country_code, count(DISTINCT client_code), count(DISTINCT enquiry_no)
        FROM {open_rows_sql("country_facts", SIX_YEARS)} JOIN live USING (tenant_id, enquiry_no)
        GROUP BY tenant_id, snapshot_date, ROLLUP (country_code)""",
        data_dir,
    )
    expected = {row[:4]: row[4:] for row in zip(*exact.to_pydict().values())}
    estimates = {
        row[:4]: row[4:]
        for row in insights.approx_open_clients(spark, data_dir).collect()
    }
    assert estimates.keys() == expected.keys()
    for group, counts in expected.items():
        assert estimates[group] == pytest.approx(counts, rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in query_live_rows(data_dir):
        group = (row["tenant_id"], row["booking_fy"], row["tour_type"])
        groups[*group, "lead_days"].append(
            (row["departure_date"] - row["booking_date"]).days
        )
        if row["booking_value"] is not None:
            groups[*group, "booking_value"].append(float(row["booking_value"]))

    estimates = insights.approx_booking_quantiles(spark, data_dir).collect()
    assert {row[:4]: row.n for row in estimates} == {
        group: len(values) for group, values in groups.items()
    }
    for row in estimates:
        values, tolerance = sorted(groups[row[:4]]), 0.01 * row.n + 1
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in values
            first_rank = bisect_left(values, estimate) + 1
            last_rank = bisect_right(values, estimate)
            assert first_rank - tolerance <= quantile * row.n <= last_rank + tolerance


def test_top_clients_include_all_heavy_hitters(spark, data_dir):
    clients = [
        (row["tenant_id"], row["client_code"])
        for row in query_live_rows(data_dir)
        if row["client_code"] is not None
    ]
    counts = Counter(clients)
    totals = Counter(tenant for tenant, _ in clients)
    top_clients = {
        row[:2]: row for row in insights.approx_top_clients(spark, data_dir).collect()
    }

    assert {
        client for client, count in counts.items() if count >= 0.01 * totals[client[0]]
    } <= top_clients.keys()
    for client, row in top_clients.items():
        assert row.tenant_bookings == totals[row.tenant_id]
        assert (
            abs(row.bookings - counts[client])
            <= 0.005 * row.tenant_bookings
            <= counts[client]
        )


def test_duplicate_groups_match_pairwise_comparison(spark, data_dir):
    bookings_by_client = defaultdict(list)
    for row in query_live_rows(data_dir):
        if row["client_code"] is not None:
            bookings_by_client[row["tenant_id"], row["client_code"]].append(row)

    expected = []
    for (tenant, _), bookings in bookings_by_client.items():
        values = {
            booking["enquiry_no"]: booking["booking_value"] or 0 for booking in bookings
        }
        groups = {enquiry_no: {enquiry_no} for enquiry_no in values}
        for left, right in combinations(bookings, 2):
            matching_columns = {
                name
                for name in left
                if left[name] is not None and left[name] == right[name]
            }
            is_same_sale = {
                "booking_date",
                "booking_value",
            } <= matching_columns and left["booking_value"] > 0
            if {
                "tour_generic_code",
                "departure_date",
            } <= matching_columns or is_same_sale:
                merged = groups[left["enquiry_no"]] | groups[right["enquiry_no"]]
                groups.update(dict.fromkeys(merged, merged))
        expected += [
            (
                tenant,
                enquiry_no,
                min(group),
                len(group),
                sum(values[member] for member in group),
            )
            for enquiry_no, group in groups.items()
            if len(group) > 1
        ]
    assert expected
    assert collect_sorted_rows(
        insights.duplicate_booking_groups(spark, data_dir), "*"
    ) == sorted(expected)


def test_long_chain_of_duplicates_forms_one_group(spark, tmp_path):
    enquiry_nos = list(range(1, 101))
    random.Random(1).shuffle(enquiry_nos)
    feeds = FeedBuilder()
    # Each booking matches one neighbour on tour and departure date, and the other on booking date and value.
    for position, enquiry_no in enumerate(enquiry_nos):
        departs_on = date(2026, 1, 1) + timedelta(days=position // 2)
        feeds.save(
            enquiry_no,
            "2025-01-01",
            "2025-01-01",
            str(departs_on),
            {"IN": 1 + (position + 1) // 2},
        )
    groups = insights.duplicate_booking_groups(spark, feeds.write(tmp_path))
    assert collect_sorted_rows(groups, "group_no", "group_size") == [(1, 100)] * 100


def test_proportional_fitting_matches_reference_implementation(spark, data_dir):
    cells = run_sql(
        f"""{FEEDS}
        SELECT tenant_id, country_code, rdm, greatest(sum(booking_value) FILTER (is_current), 0)::DOUBLE AS this_year,
            greatest(sum(booking_value) FILTER (NOT is_current), 0)::DOUBLE AS last_year, last_year AS fitted
        FROM two_years GROUP BY 1, 2, 3 HAVING this_year > 0 OR last_year > 0""",
        data_dir,
    ).to_pylist()
    for axis in ["country_code", "rdm"] * 20:
        targets, sums = Counter(), Counter()
        for cell in cells:
            targets[cell["tenant_id"], cell[axis]] += cell["this_year"]
            sums[cell["tenant_id"], cell[axis]] += cell["fitted"]
        for cell in cells:
            if cell["fitted"]:
                cell["fitted"] *= (
                    targets[cell["tenant_id"], cell[axis]]
                    / sums[cell["tenant_id"], cell[axis]]
                )

    actual = {
        row[:3]: tuple(map(float, row[3:]))
        for row in models.yoy_mix_adjusted(spark, data_dir).collect()
    }
    assert len(actual) == len(cells)
    for cell in cells:
        values = tuple(cell.values())
        assert actual[values[:3]] == pytest.approx(values[3:], rel=1e-9)


def area_under_curve(scored) -> float:
    num_positive = scored.cancelled.sum()
    num_negative = (~scored.cancelled).sum()
    rank_sum = scored.risk.rank()[scored.cancelled].sum()
    return (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def test_risk_ranks_held_out_cancellations_higher(spark, medium_dir):
    scored = models.cancellation_risk(spark, medium_dir).toArrow().to_pandas()
    held_out = scored[scored.data_split == "test"]
    assert len(held_out) > 1000
    assert area_under_curve(held_out) >= 0.65


def test_backtest_risk_is_calibrated_to_observed_cancellations(spark, sample_root):
    scored = (
        models.risk_position_backtest(spark, f"{sample_root}/sf0.1")
        .toArrow()
        .to_pandas()
    )
    scored = scored[scored.rdm <= 12]
    assert len(scored) >= 5000
    assert area_under_curve(scored) >= 0.65
    for min_rdm, max_rdm, rel_tolerance in [
        (1, 12, 0.1),
        (1, 3, 0.25),
        (4, 6, 0.25),
        (7, 12, 0.25),
    ]:
        expected, observed = scored[scored.rdm.between(min_rdm, max_rdm)][
            ["risk", "cancelled"]
        ].sum()
        assert abs(expected - observed) <= rel_tolerance * observed + 4 * math.sqrt(
            observed
        )


def test_later_versions_affect_backtest_label_but_not_risk(
    spark, tmp_path, seven_bookings
):
    seven_bookings.save(8, "2023-01-01", "2023-01-01", "2023-06-01", {"IN": 100})
    seven_bookings.save(9, "2025-04-24 23:59", "2025-04-15", "2025-05-02", {"IN": 100})
    seven_bookings.cancel(8, "2025-04-25", "2023-01-01")
    seven_bookings.cancel(9, "2025-04-25", "2025-04-15")
    # At the cutoff, one uncancelled past trip gives a lifetime risk of 1/3, and half of booking 9's 18 days had passed.
    assert models.risk_position_backtest(
        spark, seven_bookings.write(tmp_path)
    ).collect() == [("acme", 9, 2, 100, True, pytest.approx(0.2), pytest.approx(80), 0)]


def test_expected_value_scales_with_passenger_count(spark, tmp_path):
    feeds = FeedBuilder()
    for enquiry_no, pax in enumerate([1, 2, 4, 10, 30, 100], start=1):
        feeds.save(
            enquiry_no,
            "2024-01-01",
            "2024-01-01",
            "2024-06-01",
            {"IN": 100 * pax},
            pax=pax,
        )
    feeds.save(9, "2026-01-01", "2026-01-01", "2026-06-01", pax=61)
    estimates = models.expected_booking_value(spark, feeds.write(tmp_path))
    assert dict(collect_sorted_rows(estimates, "enquiry_no", "expected_value"))[
        9
    ] == pytest.approx(6100, rel=0.01)


def test_position_is_discounted_by_remaining_cancellation_risk(spark, hostile_dir):
    risks = {
        row[:2]: row.risk
        for row in models.cancellation_risk(spark, hostile_dir).collect()
    }
    expected = Counter()
    for fact in run_sql(
        f"{FEEDS} SELECT * FROM {open_rows_sql('country_facts', ['2026-04-24'])}",
        hostile_dir,
    ).to_pylist():
        total_days = (fact["departure_date"] - fact["booking_date"]).days + 1
        remaining_days = (fact["departure_date"] - fact["snapshot_date"]).days + 1
        risk = risks[fact["tenant_id"], fact["enquiry_no"]]
        p_travel = 1 - risk
        p_cancel_later = risk * remaining_days / total_days
        value = float(fact["booking_value"] or 0)
        expected[fact["tenant_id"], fact["rdm"]] += (
            value * p_travel / (p_travel + p_cancel_later)
        )

    actual = {
        row[:2]: row.expected_value
        for row in models.risk_adjusted_position(spark, hostile_dir).collect()
    }
    assert actual == pytest.approx(dict(expected), rel=1e-4)


def test_expected_values_beat_median_baseline_on_held_out_bookings(spark, medium_dir):
    scored = (
        models.expected_booking_value(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .astype({"booking_value": float})
    )
    train = scored[scored.data_split == "train"]
    held_out = scored[scored.data_split == "test"]
    model_error = np.log(held_out.expected_value / held_out.booking_value).abs().mean()
    baseline_error = (
        np.log(train.booking_value.median() / held_out.booking_value).abs().mean()
    )
    assert len(held_out) > 1000
    assert model_error <= 0.5 * baseline_error


def test_models_score_all_edge_case_rows(spark, hostile_dir):
    bookings_sql = f"""{FEEDS}
        SELECT DISTINCT tenant_id, enquiry_no FROM versions WHERE NOT cancels AND departure_date IS NOT NULL"""
    live_keys = {
        (row["tenant_id"], row["enquiry_no"]) for row in query_live_rows(hostile_dir)
    }

    risks = models.cancellation_risk(spark, hostile_dir).collect()
    assert len(risks) == run_sql(bookings_sql, hostile_dir).num_rows
    assert all(
        0 <= row.risk <= 1 and row.cancelled == (row[:2] not in live_keys)
        for row in risks
    )
    estimates = models.expected_booking_value(spark, hostile_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(live_keys)
    assert all(0 < row.expected_value < math.inf for row in estimates)


@pytest.mark.parametrize("past_values", [[], [100], [100, 400]])
def test_models_handle_minimal_training_data(spark, tmp_path, past_values):
    feeds = FeedBuilder()
    feeds.save(1, "2026-01-01", "2026-01-01", "2026-06-01", {"IN": 100})
    for enquiry_no, value in enumerate(past_values, start=2):
        feeds.save(enquiry_no, "2024-01-01", "2024-01-01", "2024-06-01", {"IN": value})
    data_dir = feeds.write(tmp_path)
    assert all(
        0 < row.risk < 1 for row in models.cancellation_risk(spark, data_dir).collect()
    )
    assert all(
        0 < row.expected_value < 401
        for row in models.expected_booking_value(spark, data_dir).collect()
    )
