"""Year-on-year reports comparing forward bookings with the same date last year.

Years are aligned on the relative departure month (``rdm``), counted from each year's own snapshot date,
and never on the calendar month. A group that is missing from one year defaults to 0 for that year.

Values are additive across countries and tours, but not across tags, since every tag of a booking carries
its full value. Snapshot-based reports therefore accept at most one tag.

A report's ``data_dir`` is either a directory of change feeds or, with ``from_store``, the root of a store.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_format,
    dense_rank,
    desc,
    explode,
    first,
    grouping,
    inline,
    lag,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    substring_index,
    when,
    year,
    zeroifnull,
)

from forwardbook.functions.rules import (
    HORIZON_MONTHS,
    PRIOR_YEARS,
    REPORT_DATE,
    RETENTION_DAYS,
    same_day_across_years,
    financial_year_start,
    is_open,
    relative_month,
    variance_pct,
    years_before,
)
from forwardbook.operators.bookings import (
    build_facts,
    deduplicate_child_rows,
    get_live_bookings_as_of,
)
from forwardbook.operators.positions import (
    get_open_facts,
    build_position_events,
    build_position_spans,
)
from forwardbook.schemas import (
    BOOKING_KEY,
    COUNTRY_COLUMNS,
    COUNTRY_FEED,
    HEADER_FEED,
    MONEY_TOTAL,
    TAG_FEED,
    VERSION_KEY,
)
from forwardbook.sources.store import (
    COUNTRY_FACTS,
    COUNTRY_SNAPSHOT,
    TAG_FACTS,
    TAG_SNAPSHOT,
    get_built_snapshot_partitions,
    read_table,
)

logger = logging.getLogger(__name__)

MEASURES = ("value", "pax")
VALUE_COMPARISON = ["current_value", "prior_value", "variance_value", "variance_pct"]


@dataclass(frozen=True)
class Selection:
    """Report filters. An empty filter matches all rows; a non-empty one matches exact values and excludes nulls."""

    tenants: tuple[str, ...] = ()
    tour_types: tuple[str, ...] = ()
    tour_codes: tuple[str, ...] = ()
    country_codes: tuple[str, ...] = ()
    tags: tuple[str, ...] = ()

    def matches_dimensions(self) -> Column:
        """Build a predicate from all filters except tags, as the country facts have no tag column."""
        predicate = lit(True)
        for column, values in [
            ("tenant_id", self.tenants),
            ("tour_type", self.tour_types),
            ("tour_generic_code", self.tour_codes),
            ("country_code", self.country_codes),
        ]:
            if values:
                predicate &= col(column).isin(*values)
        return predicate


# Predefined filters for the standard reports.
NO_FILTER = Selection()
WILDLIFE = Selection(tags=("Wildlife",))
LEADING_THEMES = Selection(tags=("Wildlife", "Walking", "Honeymoon"))
CORE_MARKETS = Selection(
    tour_types=("Escorted", "Tailored"), country_codes=("XVE", "XAS", "XBR")
)
CORE_OUTDOORS = Selection(
    tour_types=CORE_MARKETS.tour_types,
    country_codes=CORE_MARKETS.country_codes,
    tags=("Wildlife", "Walking"),
)


def select_facts(
    spark: SparkSession, data_dir: str, selection: Selection, from_store: bool
) -> DataFrame:
    """Return the country facts matching ``selection``. A booking that matches several tags is counted once."""
    if from_store:
        facts = read_table(spark, data_dir, COUNTRY_FACTS)
    else:
        headers = spark.read.schema(HEADER_FEED).parquet(
            f"{data_dir}/header_feed.parquet"
        )
        countries = spark.read.schema(COUNTRY_FEED).parquet(
            f"{data_dir}/country_feed.parquet"
        )
        facts = build_facts(headers, countries, COUNTRY_COLUMNS)
    facts = facts.filter(selection.matches_dimensions())
    if not selection.tags:
        return facts

    if from_store:
        tags = read_table(spark, data_dir, TAG_FACTS)
        join_key = BOOKING_KEY
    else:
        tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")
        join_key = VERSION_KEY
    tagged_keys = (
        tags.filter(col("tag_name").isin(*selection.tags)).select(*join_key).distinct()
    )
    return facts.join(tagged_keys, join_key)


def check_tenant_readiness(
    spark: SparkSession,
    store: str,
    dates: list[date],
    tenants: Collection[str] | None = None,
    by_tag: bool = True,
) -> dict[str, bool]:
    """Return whether each tenant has a built snapshot, even an empty one, for all ``dates``.

    If ``tenants`` is None, check every tenant with a snapshot for at least one of the dates.
    A daily run can fail for a single tenant. Reporting on it regardless would show all its bookings as lost.
    """
    tables = [COUNTRY_SNAPSHOT, TAG_SNAPSHOT] if by_tag else [COUNTRY_SNAPSHOT]
    built = [
        get_built_snapshot_partitions(spark, store, table, tenants, dates)
        for table in tables
    ]
    if tenants is None:
        tenants = {tenant for partitions in built for tenant, _ in partitions}
    return {
        tenant: all(
            (tenant, day) in partitions for partitions in built for day in dates
        )
        for tenant in tenants
    }


def read_stored_position(
    spark: SparkSession,
    store: str,
    dates: list[date],
    tenants: Collection[str],
    by_tag: bool,
) -> DataFrame:
    """Read the country or country-tag snapshot for ``dates`` and ``tenants`` (all tenants if empty).

    Tenants missing any of the dates are skipped with a warning. Raises ``ValueError`` instead if such a tenant
    was explicitly requested, or if no tenants remain.
    """
    readiness = check_tenant_readiness(spark, store, dates, tenants or None, by_tag)
    ready_tenants = [tenant for tenant in readiness if readiness[tenant]]
    missing_tenants = sorted(readiness.keys() - ready_tenants)
    message = f"The store has no snapshot for {' or '.join(map(str, dates))} of {missing_tenants or 'any tenant'}"
    if not ready_tenants or (tenants and missing_tenants):
        raise ValueError(message)
    if missing_tenants:
        logger.warning("%s, which the report leaves out", message)
    return read_table(
        spark, store, TAG_SNAPSHOT if by_tag else COUNTRY_SNAPSHOT, ready_tenants, dates
    )


def select_position(
    spark: SparkSession,
    data_dir: str,
    dates: list[date],
    selection: Selection,
    from_store: bool,
) -> DataFrame:
    """Return the position rows for ``dates`` that match ``selection``, with the snapshot columns.

    From a store, read the country snapshot, or the country-tag snapshot if a tag is selected.
    From feeds, return the open facts for the caller to aggregate.
    """
    if len(set(selection.tags)) > 1:
        raise ValueError(
            f"Values don't add across tags, so choose one of {selection.tags} or use yoy_any_tags"
        )
    if not from_store:
        return get_open_facts(
            select_facts(spark, data_dir, selection, from_store), dates
        )
    position = read_stored_position(
        spark, data_dir, dates, selection.tenants, by_tag=bool(selection.tags)
    )
    if selection.tags:
        position = position.filter(col("tag_name") == selection.tags[0])
    return position.filter(selection.matches_dimensions())


def yoy_aggregates(is_current: Column) -> list[Column]:
    """Return aggregate expressions for current and prior-year value and passengers, and the value variance.

    Conditional aggregation in one pass keeps groups that exist in only one year, without an outer join.
    """
    value = col("booking_value")
    pax = col("no_of_pax")
    current_value = zeroifnull(F.sum(when(is_current, value))).cast(MONEY_TOTAL)
    prior_value = zeroifnull(F.sum(when(~is_current, value))).cast(MONEY_TOTAL)
    return [
        current_value.alias("current_value"),
        prior_value.alias("prior_value"),
        zeroifnull(F.sum(when(is_current, pax))).alias("current_pax"),
        zeroifnull(F.sum(when(~is_current, pax))).alias("prior_pax"),
        (current_value - prior_value).cast(MONEY_TOTAL).alias("variance_value"),
        variance_pct(current_value, prior_value).alias("variance_pct"),
    ]


def pivot_grid(
    monthly_totals: DataFrame, keys: list[str], snapshot_date: date, measure: str
) -> DataFrame:
    """Pivot year-on-year totals by ``keys`` and ``rdm`` into four labelled rows per group, one column per month."""
    if measure not in MEASURES:
        raise ValueError(f"Unknown measure {measure!r}: choose one of {MEASURES}")
    current = col(f"current_{measure}")
    prior = col(f"prior_{measure}")
    metrics = {
        snapshot_date.isoformat(): current,
        years_before(snapshot_date, 1).isoformat(): prior,
        "Variance £" if measure == "value" else "Variance": current - prior,
        "Variance %": variance_pct(current, prior),
    }
    row_structs = [
        struct(
            lit(order).alias("row_order"),
            lit(label).alias("row_label"),
            metric.cast("double").alias("figure"),
        )
        for order, (label, metric) in enumerate(metrics.items(), start=1)
    ]
    horizon = list(range(1, HORIZON_MONTHS + 1))
    # Fill months that have no bookings in either year with 0, except in the percentage row, which stays null.
    fill_value = when(col("row_order") < len(row_structs), 0.0)
    return (
        monthly_totals.select(*keys, "rdm", inline(array(*row_structs)))
        .groupBy(*keys, "row_order", "row_label")
        .pivot("rdm", horizon)
        .agg(first("figure"))
        .select(
            *keys,
            "row_order",
            "row_label",
            *[coalesce(str(rdm), fill_value).alias(f"rdm_{rdm}") for rdm in horizon],
        )
    )


def rank_countries(position: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate a position by country, date and month, and add ``country_rank`` within each ``keys`` group.

    Countries are identified by code and ranked by total value across all dates, with ties broken by code.
    ``country_name`` is set to the latest non-null name, so that a renamed country is not split into two groups.
    """
    country_window = Window.partitionBy(*keys, "country_code")
    rank_window = Window.partitionBy(*keys).orderBy(
        desc("combined_value"), asc_nulls_first("country_code")
    )
    dated_name = when(
        col("country_name").isNotNull(), struct("snapshot_date", "country_name")
    )
    return (
        position.groupBy(*keys, "country_code", "country_name", "snapshot_date", "rdm")
        .agg(
            F.sum("booking_value").alias("booking_value"),
            F.sum("no_of_pax").alias("no_of_pax"),
        )
        # Each group is now small (countries x months). Repartition once so later steps need no further shuffle.
        .repartition(*keys)
        .withColumn(
            "combined_value", zeroifnull(F.sum("booking_value").over(country_window))
        )
        .withColumn(
            "country_name", F.max(dated_name).over(country_window)["country_name"]
        )
        .withColumn("country_rank", dense_rank().over(rank_window))
    )


def build_overall_grid(
    position: DataFrame, keys: list[str], snapshot_date: date, measure: str
) -> DataFrame:
    """Build one grid per ``keys`` group, comparing ``snapshot_date`` with the same day a year earlier."""
    monthly_totals = (
        position.groupBy(*keys, "rdm").agg(
            *yoy_aggregates(col("snapshot_date") == snapshot_date)
        )
        # Each group now has at most 24 rows. Repartition so both pivot aggregations share one shuffle.
        .repartition(*keys)
    )
    return pivot_grid(monthly_totals, keys, snapshot_date, measure)


def build_country_grid(
    position: DataFrame, keys: list[str], snapshot_date: date, measure: str, top: int
) -> DataFrame:
    """Build a grid for each of the ``top`` countries per ``keys`` group, plus one for the rest combined."""
    # Identify the Others bucket by rank, as a source may also use 'OTH' as a real country code.
    is_top = col("country_rank") <= top
    country_keys = [*keys, "country_rank", "country_code", "country_name"]
    monthly_totals = (
        rank_countries(position, keys)
        .withColumns(
            {
                "country_rank": least("country_rank", lit(top + 1)),
                "country_code": when(is_top, col("country_code")).otherwise("OTH"),
                "country_name": when(is_top, col("country_name")).otherwise("Others"),
            }
        )
        .groupBy(*country_keys, "rdm")
        .agg(*yoy_aggregates(col("snapshot_date") == snapshot_date))
    )
    return pivot_grid(monthly_totals, country_keys, snapshot_date, measure)


def yoy_overall(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = NO_FILTER,
    from_store: bool = False,
    measure: str = "value",
) -> DataFrame:
    """Return the overall grid per tenant: current year, prior year and both variances, by departure month."""
    position = select_position(
        spark, data_dir, same_day_across_years(snapshot_date, 1), selection, from_store
    )
    return build_overall_grid(position, ["tenant_id"], snapshot_date, measure).orderBy(
        "tenant_id", "row_order"
    )


def yoy_for_tag(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = WILDLIFE,
    from_store: bool = False,
) -> DataFrame:
    """Return the overall grid for bookings with the selected tag, regardless of their other tags."""
    if not selection.tags:
        raise ValueError("This report needs a tag")
    return yoy_overall(spark, data_dir, snapshot_date, selection, from_store)


def yoy_filtered_pax(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = CORE_MARKETS,
    from_store: bool = False,
) -> DataFrame:
    """Return the overall grid of passenger counts. Passengers are counted in each selected country they visit."""
    return yoy_overall(
        spark, data_dir, snapshot_date, selection, from_store, measure="pax"
    ).drop("row_label")


def yoy_by_country(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = NO_FILTER,
    from_store: bool = False,
    measure: str = "value",
    top: int = 10,
) -> DataFrame:
    """Return a grid for each of a tenant's top countries by value, followed by one for the rest combined."""
    position = select_position(
        spark, data_dir, same_day_across_years(snapshot_date, 1), selection, from_store
    )
    grid = build_country_grid(position, ["tenant_id"], snapshot_date, measure, top)
    sort_keys = ["tenant_id", "country_rank", "row_order"]
    return grid.select(*sort_keys, *grid.drop(*sort_keys).columns).orderBy(*sort_keys)


def yoy_by_country_for_tag(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = WILDLIFE,
    from_store: bool = False,
    top: int = 10,
) -> DataFrame:
    """Return the by-country grid for bookings with the selected tag, ranking countries within that tag."""
    if not selection.tags:
        raise ValueError("This report needs a tag")
    return yoy_by_country(
        spark, data_dir, snapshot_date, selection, from_store, top=top
    )


def publish_grids(
    spark: SparkSession,
    store: str,
    tenants: Collection[str],
    snapshot_date: date = REPORT_DATE,
    top: int = 10,
) -> DataFrame:
    """Write each tenant's overall and by-country grids, for all bookings and for each tag, from the stored snapshots.

    Overwrites ``reports/<date>`` in the store, partitioned by tenant. Reads the output back and returns one row per
    grid with its row count, both years' totals and the status 'published'. A tenant without grids gets one row:
    'not_built' if a snapshot is missing for either date, or 'empty' if it had no open bookings on those dates.
    """
    dates = same_day_across_years(snapshot_date, 1)
    path = f"{store}/reports/{snapshot_date}"
    readiness = check_tenant_readiness(spark, store, dates, tenants)
    ready_tenants = [tenant for tenant in readiness if readiness[tenant]]
    tagged = read_table(spark, store, TAG_SNAPSHOT, ready_tenants, dates).filter(
        col("tag_name").isNotNull()
    )
    position = read_table(
        spark, store, COUNTRY_SNAPSHOT, ready_tenants, dates
    ).unionByName(tagged, allowMissingColumns=True)

    keys = ["tenant_id", "tag_name"]
    by_country = build_country_grid(
        position, keys, snapshot_date, "value", top
    ).withColumn("report", lit("by_country"))
    overall = build_overall_grid(position, keys, snapshot_date, "value").withColumn(
        "report", lit("overall")
    )
    grids = by_country.unionByName(overall, allowMissingColumns=True)
    (
        grids.repartition("tenant_id")
        .sortWithinPartitions(*keys, "report", "country_rank", "row_order")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("tenant_id")
        .parquet(path)
    )

    monthly_values = array(
        *[col(f"rdm_{rdm}").cast(MONEY_TOTAL) for rdm in range(1, HORIZON_MONTHS + 1)]
    )
    row_total = aggregate(
        monthly_values,
        lit(0).cast(MONEY_TOTAL),
        lambda acc, x: (acc + x).cast(MONEY_TOTAL),
    )
    published = (
        spark.read.schema(grids.schema)
        .parquet(path)
        .fillna("", "tenant_id")
        .groupBy("tenant_id", "report", "tag_name")
        .agg(
            lit("published").alias("status"),
            count("*").alias("grid_rows"),
            F.sum(when(col("row_order") == 1, row_total))
            .cast(MONEY_TOTAL)
            .alias("current_total"),
            F.sum(when(col("row_order") == 2, row_total))
            .cast(MONEY_TOTAL)
            .alias("prior_total"),
        )
    )
    return (
        spark.createDataFrame(
            list(readiness.items()), "tenant_id string, is_ready boolean"
        )
        .join(published, "tenant_id", "left")
        .withColumn(
            "status",
            coalesce("status", when(col("is_ready"), "empty").otherwise("not_built")),
        )
        .drop("is_ready")
    )


def top_countries(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = NO_FILTER,
    from_store: bool = False,
    top: int = 10,
) -> DataFrame:
    """Return each tenant's top countries, ranked by combined current and prior-year value."""
    position = select_position(
        spark, data_dir, same_day_across_years(snapshot_date, 1), selection, from_store
    )
    country_keys = ["tenant_id", "country_rank", "country_code", "country_name"]
    return (
        rank_countries(position, ["tenant_id"])
        .filter(col("country_rank") <= top)
        .groupBy(*country_keys)
        .agg(*yoy_aggregates(col("snapshot_date") == snapshot_date))
        .select(*country_keys, "current_value", "prior_value")
        .withColumn(
            "combined_value",
            (col("current_value") + col("prior_value")).cast(MONEY_TOTAL),
        )
        .orderBy("tenant_id", "country_rank")
    )


def yoy_multi_year(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = NO_FILTER,
    from_store: bool = False,
    prior_years: int = PRIOR_YEARS,
) -> DataFrame:
    """Return the position on the snapshot date and the same day of each prior year, with year-on-year variances."""
    dates = same_day_across_years(snapshot_date, prior_years)
    position = select_position(spark, data_dir, dates, selection, from_store)

    # Collect each tenant's totals into a map (at most dates x months entries), then expand to every date
    # and month, so that a year without bookings is zero-filled and still compared.
    map_key = struct("snapshot_date", "rdm")
    tenant_totals = (
        position.groupBy("tenant_id", "snapshot_date", "rdm")
        .agg(
            F.sum("booking_value").alias("booking_value"),
            F.sum("no_of_pax").alias("no_of_pax"),
        )
        .groupBy("tenant_id")
        .agg(
            map_from_entries(
                collect_list(struct(map_key, struct("booking_value", "no_of_pax")))
            ).alias("sums")
        )
    )
    grid = (
        tenant_totals.withColumn("snapshot_date", explode(lit(dates)))
        .withColumn("rdm", explode(sequence(lit(1), lit(HORIZON_MONTHS))))
        .select(
            "tenant_id",
            "snapshot_date",
            "rdm",
            zeroifnull(col("sums")[map_key]["booking_value"])
            .cast(MONEY_TOTAL)
            .alias("booking_value"),
            zeroifnull(col("sums")[map_key]["no_of_pax"]).alias("no_of_pax"),
        )
    )
    prior_value = lag("booking_value").over(
        Window.partitionBy("tenant_id", "rdm").orderBy("snapshot_date")
    )
    return grid.withColumns(
        {
            "variance_value": (col("booking_value") - prior_value).cast(MONEY_TOTAL),
            "variance_pct": variance_pct(col("booking_value"), prior_value),
        }
    )


def yoy_shortfall(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = NO_FILTER,
    from_store: bool = False,
    threshold_pct: int | Decimal = 10,
) -> DataFrame:
    """Return the departure months where a country's value is down year on year by more than ``threshold_pct``."""
    position = select_position(
        spark, data_dir, same_day_across_years(snapshot_date, 1), selection, from_store
    )
    current = col("current_value")
    prior = col("prior_value")
    return (
        position.groupBy("tenant_id", "country_code", "rdm")
        .agg(*yoy_aggregates(col("snapshot_date") == snapshot_date))
        # Compare as decimals so that a drop exactly equal to the threshold is always excluded.
        .filter((prior > 0) & (current * 100 < prior * (100 - threshold_pct)))
        .withColumn(
            "departure_month",
            date_format(add_months(lit(snapshot_date), col("rdm") - 1), "yyyy-MM"),
        )
        .select(
            "tenant_id",
            "country_code",
            "rdm",
            "departure_month",
            "current_value",
            "prior_value",
            "variance_pct",
        )
    )


def yoy_price_volume(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = NO_FILTER,
    from_store: bool = False,
) -> DataFrame:
    """Decompose each country's variance into volume and price effects.

    ``volume_effect`` is the change in passengers times the prior-year price per passenger; ``price_effect`` is
    the remainder. If either year has no passengers, prices can't be compared and all variance counts as volume.
    """
    position = select_position(
        spark, data_dir, same_day_across_years(snapshot_date, 1), selection, from_store
    )
    current_pax = col("current_pax")
    prior_pax = col("prior_pax")
    volume_effect = when(
        (current_pax > 0) & (prior_pax > 0),
        (current_pax - prior_pax) / prior_pax * col("prior_value"),
    ).otherwise(col("variance_value").cast("double"))
    return (
        position.groupBy("tenant_id", "country_code")
        .agg(*yoy_aggregates(col("snapshot_date") == snapshot_date))
        .withColumns(
            {
                "volume_effect": volume_effect,
                "price_effect": col("variance_value") - volume_effect,
            }
        )
    )


def yoy_by_tour(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = NO_FILTER,
    from_store: bool = False,
    months_ahead: int = 12,
) -> DataFrame:
    """Compare the next ``months_ahead`` months year on year per tour, with subtotals per tour type and tenant.

    ``level`` distinguishes subtotal rows from rows whose tour or tour type is null in the data.
    """
    position = select_position(
        spark, data_dir, same_day_across_years(snapshot_date, 1), selection, from_store
    )
    tour_keys = ["tenant_id", "tour_type", "tour_generic_code"]
    level = (
        when(grouping("tour_type") == 1, "tenant")
        .when(grouping("tour_generic_code") == 1, "tour_type")
        .otherwise("tour")
    )
    return (
        position.filter(col("rdm") <= months_ahead)
        # Pre-aggregate to avoid replicating the fact rows for each grouping set.
        .groupBy(*tour_keys, "snapshot_date")
        .agg(
            F.sum("booking_value").alias("booking_value"),
            F.sum("no_of_pax").alias("no_of_pax"),
        )
        .groupingSets([tour_keys, tour_keys[:2], tour_keys[:1]], *tour_keys)
        .agg(
            level.alias("level"), *yoy_aggregates(col("snapshot_date") == snapshot_date)
        )
        .select(
            "tenant_id", "level", "tour_type", "tour_generic_code", *VALUE_COMPARISON
        )
    )


def yoy_by_financial_year(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = NO_FILTER,
    from_store: bool = False,
) -> DataFrame:
    """Compare the position year on year by booking and departure financial year.

    Years are offsets from the snapshot date's financial year: 0 is the same year, -1 the previous, 1 the next.
    """
    position = select_position(
        spark, data_dir, same_day_across_years(snapshot_date, 1), selection, from_store
    )
    snapshot_fy = year(financial_year_start(col("snapshot_date")))
    return (
        position.groupBy(
            "tenant_id",
            (substring_index("booking_fy", "-", 1).cast("int") - snapshot_fy).alias(
                "booking_fy_offset"
            ),
            (substring_index("departure_fy", "-", 1).cast("int") - snapshot_fy).alias(
                "departure_fy_offset"
            ),
        )
        .agg(*yoy_aggregates(col("snapshot_date") == snapshot_date))
        .select(
            "tenant_id", "booking_fy_offset", "departure_fy_offset", *VALUE_COMPARISON
        )
    )


def tag_breakdown(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = NO_FILTER,
    from_store: bool = False,
) -> DataFrame:
    """Compare the position year on year per tag. A booking counts in full under each tag, so there is no total."""
    dates = same_day_across_years(snapshot_date, 1)
    if from_store:
        position = read_stored_position(
            spark, data_dir, dates, selection.tenants, by_tag=True
        )
    else:
        headers = spark.read.schema(HEADER_FEED).parquet(
            f"{data_dir}/header_feed.parquet"
        )
        countries = spark.read.schema(COUNTRY_FEED).parquet(
            f"{data_dir}/country_feed.parquet"
        )
        tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")
        version_tags = tags.select(*VERSION_KEY, "tag_name").distinct()
        position = get_open_facts(
            build_facts(headers, countries, COUNTRY_COLUMNS).join(
                version_tags, VERSION_KEY
            ),
            dates,
        )

    if selection.tags:
        position = position.filter(col("tag_name").isin(*selection.tags))
    return (
        position.filter(selection.matches_dimensions())
        .groupBy("tenant_id", "tag_name")
        .agg(*yoy_aggregates(col("snapshot_date") == snapshot_date))
        .drop("variance_value")
    )


def yoy_any_tags(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = LEADING_THEMES,
    from_store: bool = False,
) -> DataFrame:
    """Return year-on-year totals for bookings with any selected tag. Reads the facts to avoid double counting."""
    facts = select_facts(spark, data_dir, selection, from_store)
    is_current = col("snapshot_date") == snapshot_date
    return (
        get_open_facts(facts, same_day_across_years(snapshot_date, 1))
        .groupBy(*BOOKING_KEY, "snapshot_date", "rdm")
        .agg(
            F.sum("booking_value").alias("booking_value"),
            F.sum("no_of_pax").alias("no_of_pax"),
        )
        .groupBy("tenant_id", "rdm")
        .agg(
            count_if(is_current).alias("current_count"),
            count_if(~is_current).alias("prior_count"),
            *yoy_aggregates(is_current),
        )
        .select("tenant_id", "rdm", "current_count", "prior_count", *VALUE_COMPARISON)
    )


def yoy_by_booking_month(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = NO_FILTER,
    from_store: bool = False,
) -> DataFrame:
    """Compare financial year-to-date bookings with the same period last year, including departed bookings.

    Booking and departure months are numbered from the August that starts the booking's financial year.
    Reads the facts because snapshots have no booking month.
    """
    facts = select_facts(spark, data_dir, selection, from_store)
    booking_date = col("booking_date")
    in_current_ytd, in_prior_ytd = (
        booking_date.between(financial_year_start(lit(day)), day)
        for day in same_day_across_years(snapshot_date, 1)
    )
    # Also filter on booking_month to enable partition pruning when reading from a store.
    first_month = date_format(
        financial_year_start(lit(years_before(snapshot_date, 1))), "yyyy-MM"
    )
    in_month_range = col("booking_month").between(first_month, f"{snapshot_date:%Y-%m}")

    year_start = financial_year_start(booking_date)
    return (
        facts.filter((in_current_ytd | in_prior_ytd) & in_month_range)
        .groupBy(
            "tenant_id",
            relative_month(booking_date, year_start).alias("booking_month_no"),
            relative_month(col("departure_date"), year_start).alias(
                "departure_month_no"
            ),
        )
        .agg(*yoy_aggregates(in_current_ytd))
    )


def yoy_booking_month_filtered(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = CORE_OUTDOORS,
    from_store: bool = False,
) -> DataFrame:
    """Return the booking-month comparison for outdoor themes in the core markets, counting each booking once."""
    return yoy_by_booking_month(spark, data_dir, snapshot_date, selection, from_store)


def yoy_window_trend(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    selection: Selection = NO_FILTER,
    from_store: bool = False,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return each country's daily year-on-year variance over the lookback window ending on the snapshot date."""
    facts = select_facts(spark, data_dir, selection, from_store)
    start_date = snapshot_date - timedelta(days=days)
    spans = build_position_spans(
        build_position_events(
            facts, ["country_code"], years_before(start_date, 1), snapshot_date
        )
    )

    # Match each report date to the spans covering that date or the same day a year earlier.
    month_offset = -12 * col("years_back")
    overlaps_window = (col("to_date") >= add_months(lit(start_date), month_offset)) & (
        col("from_date") <= add_months(lit(snapshot_date), month_offset)
    )
    return (
        spans.withColumn("years_back", explode(lit([0, 1])))
        .filter(overlaps_window)
        .withColumn(
            "snapshot_date", explode(sequence(lit(start_date), lit(snapshot_date)))
        )
        .filter(
            add_months("snapshot_date", month_offset).between(
                col("from_date"), col("to_date")
            )
        )
        .groupBy("tenant_id", "country_code", "snapshot_date")
        .agg(*yoy_aggregates(col("years_back") == 0))
        .select("tenant_id", "country_code", "snapshot_date", *VALUE_COMPARISON)
    )


def yoy_as_known(
    spark: SparkSession, data_dir: str, snapshot_date: date = REPORT_DATE
) -> DataFrame:
    """Return a point-in-time comparison by country, using each year's position as it was known on that date.

    A rebuilt position excludes bookings that were cancelled later, while today's still includes future
    cancellations, which overstates growth. Requires the full version history, so it only reads feeds.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )

    as_of_date = col("snapshot_date")
    return (
        get_live_bookings_as_of(headers, same_day_across_years(snapshot_date, 1))
        .filter(is_open(as_of_date))
        .select(
            *VERSION_KEY,
            "snapshot_date",
            relative_month(col("departure_date"), as_of_date).alias("rdm"),
        )
        .join(deduplicate_child_rows(countries, COUNTRY_COLUMNS), VERSION_KEY)
        .groupBy("tenant_id", "country_code", "rdm")
        .agg(*yoy_aggregates(as_of_date == snapshot_date))
        .select("tenant_id", "country_code", "rdm", *VALUE_COMPARISON)
    )
