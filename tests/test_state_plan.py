"""A merge plan that targets only the booking state table omits the fact input columns."""

from forwardbook.plans import fact_load
from forwardbook.schemas import FEEDS
from forwardbook.sources.store import BOOKING_STATE


def test_state_only_plan_has_same_changes_without_fact_inputs(
    spark, seven_bookings, store, tmp_path
):
    data_dir = seven_bookings.write(tmp_path)
    feeds = [
        spark.read.schema(schema).parquet(f"{data_dir}/{feed}_feed.parquet")
        for feed, schema in FEEDS.items()
    ]
    _, state_changes = fact_load.plan_merge(store, *feeds, tables=[BOOKING_STATE])
    expected = fact_load.plan_merge(store, *feeds)[1].drop(*fact_load.FACT_INPUTS)

    assert state_changes.columns == expected.columns
    assert state_changes.count() == 7
    assert sorted(state_changes.collect()) == sorted(expected.collect())
