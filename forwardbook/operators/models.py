"""Models built on the forward position: expected mix, final value forecast, cancellation risk and pricing.

Each model is fitted on aggregates or in a fixed number of passes, so the cost of fitting stays below
that of resolving the feeds.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    max_by,
    min_by,
    pmod,
    trim,
    try_divide,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from forwardbook.functions.rules import (
    HORIZON_MONTHS,
    PRIOR_YEARS,
    REPORT_DATE,
    same_day_across_years,
    end_of_day,
    financial_year_start,
    is_cancellation,
    relative_month,
    is_applicable_header,
    years_before,
)
from forwardbook.operators.bookings import (
    build_facts,
    get_live_bookings,
    deduplicate_headers,
)
from forwardbook.operators.positions import get_open_facts, compute_version_totals
from forwardbook.operators.reports import yoy_aggregates
from forwardbook.schemas import (
    BOOKING_KEY,
    COUNTRY_COLUMNS,
    COUNTRY_FEED,
    HEADER_COLUMNS,
    HEADER_FEED,
    MONEY,
    MONEY_TOTAL,
    VERSION_KEY,
)
from forwardbook.sources.store import ensure_checkpoint_dir

# Beyond this horizon, last year's departures are incomplete, so there are no final values to train on.
FORECAST_MONTHS = 12
# Number of hash buckets for clients. Collisions are acceptable because a large agency dominates its bucket.
CLIENT_GROUPS = 1024
# L2 regularisation strength of the risk model, in bookings. Shrinks rare clients towards the mean.
RISK_PENALTY = 20.0
# Smoothing weight: the number of bookings at which a tour's mean price and its tour type's are weighted equally.
PRICE_SMOOTHING = 1.0


def yoy_mix_adjusted(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    rounds: int = 20,
) -> DataFrame:
    """Scale last year's country-by-month distribution to this year's country and month totals.

    ``expected_value`` is the cell value implied by the country and month trends alone, so a large residual
    marks a cell that deviates from them. It is computed by iterative proportional fitting: each iteration
    scales every country to its current total, and then every month. Negative sums are clamped to 0.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )

    country_window = Window.partitionBy("tenant_id", "country_code")
    month_window = Window.partitionBy("tenant_id", "rdm")
    cells = (
        get_open_facts(
            build_facts(headers, countries, COUNTRY_COLUMNS),
            same_day_across_years(snapshot_date, 1),
        )
        .groupBy("tenant_id", "country_code", "rdm")
        .agg(*yoy_aggregates(col("snapshot_date") == snapshot_date))
        .filter((col("current_value") > 0) | (col("prior_value") > 0))
        .select(
            "tenant_id",
            "country_code",
            "rdm",
            greatest("current_value", lit(0)).alias("current_value"),
            greatest("prior_value", lit(0)).alias("prior_value"),
        )
        # A tenant has at most countries x months cells. Repartition once to avoid a shuffle in each iteration.
        .repartition("tenant_id")
        .withColumns(
            {
                "month_total": F.sum("current_value").over(month_window).cast("double"),
                "country_total": F.sum("current_value")
                .over(country_window)
                .cast("double"),
                "expected_value": col("prior_value").cast("double"),
            }
        )
    )
    expected = col("expected_value")
    country_scaled = expected * zeroifnull(
        try_divide("country_total", F.sum(expected).over(country_window))
    )
    month_scaled = expected * zeroifnull(
        try_divide("month_total", F.sum(expected).over(month_window))
    )
    for _ in range(rounds):
        cells = cells.withColumn("expected_value", country_scaled).withColumn(
            "expected_value", month_scaled
        )
    return cells.drop("country_total", "month_total")


def forecast_by_pickup(
    facts: DataFrame, snapshot_date: date, prior_years: int
) -> DataFrame:
    """Forecast each country's final value for the upcoming departure months using multiplicative pickup.

    Each training point pairs a country's position for a month, on the same day of a prior year, with its final
    value. ``pickup_factor`` is the least-squares slope through the origin of those points, per tenant
    and relative month, or 1 if there are none. ``forecast_value`` is the position times that factor, and
    ``final_value`` is the value booked for the month to date. A country with no ``open_facts`` on the
    snapshot date, but with later bookings, has a forecast of 0.
    """
    snapshot_col = col("snapshot_date")
    value = col("booking_value")
    observations = (
        facts.filter(col("departure_date") >= years_before(snapshot_date, prior_years))
        .withColumn(
            "snapshot_date",
            explode(lit(same_day_across_years(snapshot_date, prior_years))),
        )
        .withColumn("rdm", relative_month(col("departure_date"), snapshot_col))
        .filter(
            (col("departure_date") >= snapshot_col) & (col("rdm") <= FORECAST_MONTHS)
        )
        .groupBy("tenant_id", "country_code", "rdm", "snapshot_date")
        .agg(
            count_if(col("booking_date") <= snapshot_col).alias("open_facts"),
            zeroifnull(F.sum(when(col("booking_date") <= snapshot_col, value))).alias(
                "open_value"
            ),
            zeroifnull(F.sum(value)).alias("final_value"),
        )
    )
    x = when(snapshot_col < snapshot_date, col("open_value").cast("double"))
    y = col("final_value").cast("double")
    month_window = Window.partitionBy("tenant_id", "rdm")
    slope = try_divide(F.sum(x * y).over(month_window), F.sum(x * x).over(month_window))
    return (
        observations.withColumns(
            {
                "training_points": count_if(x != 0).over(month_window),
                "pickup_factor": coalesce(slope, lit(1.0)),
            }
        )
        .filter(snapshot_col == snapshot_date)
        .select(
            "tenant_id",
            "country_code",
            "rdm",
            col("open_value").alias("current_value"),
            "training_points",
            "pickup_factor",
            (col("open_value") * col("pickup_factor")).alias("forecast_value"),
            "final_value",
            "open_facts",
        )
    )


def final_value_forecast(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = REPORT_DATE,
    prior_years: int = PRIOR_YEARS,
) -> DataFrame:
    """Forecast the final value of the next twelve departure months, per country."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    facts = build_facts(headers, countries, COUNTRY_COLUMNS)
    forecast = forecast_by_pickup(facts, snapshot_date, prior_years)
    return forecast.filter(col("open_facts") > 0).drop("final_value", "open_facts")


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    prior_years: int = PRIOR_YEARS,
) -> DataFrame:
    """Backtest the forecast as of one year ago against the actual final values.

    Per tenant and relative month, ``forecast_error_pct`` is the weighted absolute percentage error (WAPE) across
    countries. ``no_pickup_error_pct`` is the same metric for a baseline that treats the position as final.
    Countries with no open bookings a year ago are included, and their entire final value counts as error.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    facts = build_facts(headers, countries, COUNTRY_COLUMNS)

    actual = col("final_value").cast("double")
    error_metrics = [
        (
            try_divide(F.sum(F.abs(col(estimate) - actual)), F.sum(F.abs(actual))) * 100
        ).alias(name)
        for name, estimate in [
            ("forecast_error_pct", "forecast_value"),
            ("no_pickup_error_pct", "current_value"),
        ]
    ]
    return (
        forecast_by_pickup(facts, years_before(run_date, 1), prior_years)
        .groupBy("tenant_id", "rdm")
        .agg(
            F.sum("forecast_value").alias("forecast_value"),
            F.sum(actual).alias("final_value"),
            *error_metrics,
        )
    )


def score_lifetime_risk(headers: DataFrame, run_date: date) -> DataFrame:
    """Score each booking's cancellation probability using the features known when it was first made.

    A logistic regression is trained on departures scheduled over a year ago ('train'). Those scheduled within
    the last year are held out ('test'), and the rest are 'open'. The features are lead time, tour type,
    client, and whether the booking is for one traveller or was made without a quote.
    """
    ensure_checkpoint_dir(headers.sparkSession)
    booked_at = when(~is_cancellation(), col("modified_at"))
    first_headers = (
        deduplicate_headers(headers)
        .filter(is_applicable_header())
        .groupBy(*BOOKING_KEY)
        .agg(
            max_by(is_cancellation(), "modified_at").alias("cancelled"),
            *[min_by(name, booked_at).alias(name) for name in HEADER_COLUMNS],
        )
        .filter(col("departure_date").isNotNull())
    )
    data_split = (
        when(col("departure_date") < years_before(run_date, 1), "train")
        .when(col("departure_date") < run_date, "test")
        .otherwise("open")
    )
    lead_months = floor(datediff("departure_date", "booking_date") / 30)
    features = {
        "lead": log1p(least(greatest(lead_months, lit(0)), lit(HORIZON_MONTHS))),
        "is_solo": col("no_of_pax").eqNullSafe(1).cast("double"),
        "is_unquoted": col("converted_to_quote_date").isNull().cast("double"),
        "tour_kind": lower(trim("tour_type")),
        "client_group": pmod(xxhash64("tenant_id", "client_code"), CLIENT_GROUPS).cast(
            "string"
        ),
    }
    bookings = (
        first_headers.withColumns({"data_split": data_split, **features})
        .select("tenant_id", "enquiry_no", "data_split", "cancelled", *features)
        .checkpoint()
    )

    # All features are discrete, so the optimiser can iterate over distinct combinations weighted by row count.
    train_df = (
        bookings.filter(col("data_split") == "train")
        .groupBy("cancelled", *features)
        .count()
        .checkpoint()
    )
    label_counts = dict(train_df.groupBy("cancelled").agg(F.sum("count")).collect())
    train_count = sum(label_counts.values())
    if len(label_counts) < 2:
        base_rate = (label_counts.get(True, 0) + 1) / (train_count + 2)
        return bookings.drop(*features).withColumn("risk", lit(base_rate))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=16 * CLIENT_GROUPS
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=RISK_PENALTY / train_count,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    model = regression.fit(
        hasher.transform(train_df).withColumn("label", col("cancelled").cast("double"))
    )
    return model.transform(hasher.transform(bookings)).select(
        "tenant_id",
        "enquiry_no",
        "data_split",
        "cancelled",
        vector_to_array("probability")[1].alias("risk"),
    )


def cancellation_risk(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return each booking's lifetime cancellation probability, actual outcome and data split."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    return score_lifetime_risk(headers, run_date)


def score_remaining_risk(headers: DataFrame, snapshot_date: date) -> DataFrame:
    """Return the live bookings open on a date, with their ``rdm`` and remaining cancellation ``risk``.

    The lifetime risk is conditioned on the booking not having been cancelled by the snapshot date.
    Cancellations are assumed to be uniformly distributed between booking and departure.
    """
    lifetime_risk = col("risk")
    elapsed_ratio = datediff("snapshot_date", "booking_date") / (
        datediff("departure_date", "booking_date") + 1
    )
    return (
        get_open_facts(get_live_bookings(headers), [snapshot_date])
        .join(
            score_lifetime_risk(headers, snapshot_date).select(*BOOKING_KEY, "risk"),
            BOOKING_KEY,
        )
        .withColumn(
            "risk", 1 - (1 - lifetime_risk) / (1 - lifetime_risk * elapsed_ratio)
        )
    )


def risk_position_backtest(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = years_before(REPORT_DATE, 1),
) -> DataFrame:
    """Compare predicted risk and expected value with the actual outcome for each booking open on a past date.

    The risk is point-in-time: it uses only the versions saved by the end of that day.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    as_of_headers = headers.filter(col("modified_at") < end_of_day(snapshot_date))
    live_bookings = get_live_bookings(headers).select(
        *BOOKING_KEY, lit(True).alias("is_live")
    )

    value = zeroifnull("booking_value")
    is_cancelled = col("is_live").isNull()
    return (
        score_remaining_risk(as_of_headers, snapshot_date)
        .join(live_bookings, BOOKING_KEY, "left")
        .select(
            "tenant_id",
            "enquiry_no",
            "rdm",
            value.cast(MONEY).alias("booking_value"),
            is_cancelled.alias("cancelled"),
            "risk",
            (value * (1 - col("risk"))).alias("expected_value"),
            when(is_cancelled, 0).otherwise(value).cast(MONEY).alias("actual_value"),
        )
    )


def risk_adjusted_position(
    spark: SparkSession, data_dir: str, snapshot_date: date = REPORT_DATE
) -> DataFrame:
    """Return the position per tenant and relative month, before and after adjusting for cancellation risk."""
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )

    travel_probability = 1 - col("risk")
    return (
        score_remaining_risk(headers, snapshot_date)
        .drop("booking_value", "no_of_pax")
        .join(compute_version_totals(countries), VERSION_KEY)
        .groupBy("tenant_id", "rdm")
        .agg(
            F.count("*").alias("bookings"),
            F.sum("booking_value").cast(MONEY_TOTAL).alias("booking_value"),
            F.sum(travel_probability).alias("expected_bookings"),
            F.sum(travel_probability * col("booking_value")).alias("expected_value"),
        )
    )


def expected_booking_value(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Predict each live booking's value, to impute missing prices and detect data entry errors.

    Priced bookings from earlier financial years form the training set ('train'), and this year's are held out
    ('test'). Each tour is target-encoded as its mean log price per passenger, smoothed towards its tour type
    when the tour is rare or new. A linear regression on the log value then combines this with party size,
    trip length and price drift over time.
    """
    ensure_checkpoint_dir(spark)
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")

    data_split = (
        when(zeroifnull("booking_value") == 0, "unpriced")
        .when(col("booking_date") < financial_year_start(lit(run_date)), "train")
        .otherwise("test")
    )
    # Impute missing or invalid features with typical values: 2 passengers and 14 nights.
    nights = datediff("return_date", "departure_date")
    # Sources use dates such as 2000-01-01 and 2099-12-31 as placeholders. Price those bookings as of the run date.
    years_ago = datediff(lit(run_date), "booking_date") / 365
    bookings = (
        get_live_bookings(headers)
        .select(
            "tenant_id",
            "enquiry_no",
            "booking_value",
            data_split.alias("data_split"),
            coalesce(lower(trim("tour_type")), lit("")).alias("tour_kind"),
            coalesce(upper(trim("tour_generic_code")), lit("")).alias("tour"),
            log(when(col("no_of_pax") > 0, col("no_of_pax")).otherwise(2)).alias(
                "log_pax"
            ),
            log(when(nights > 0, nights).otherwise(14)).alias("log_nights"),
            when(years_ago.between(0, 15), years_ago).otherwise(0.0).alias("years_ago"),
        )
        .withColumn("label", when(col("data_split") == "train", log("booking_value")))
        .checkpoint()
    )
    log_price = col("label") - col("log_pax")
    train_stats = bookings.agg(
        avg(log_price).alias("price"),
        F.min("label").alias("least"),
        F.max("label").alias("greatest"),
    ).first()
    output_cols = ["tenant_id", "enquiry_no", "data_split", "booking_value"]
    if train_stats.least == train_stats.greatest:
        return bookings.select(
            *output_cols, exp(lit(train_stats.least or 0.0)).alias("expected_value")
        )

    # The number of per-tour aggregates is bounded by the catalogue size, so the window partitions stay small.
    type_window = Window.partitionBy("tenant_id", "tour_kind")
    tour_window = Window.partitionBy("tenant_id", "tour")
    total, count = F.sum("prices"), F.sum("priced")
    type_price = (total.over(type_window) + PRICE_SMOOTHING * train_stats.price) / (
        count.over(type_window) + PRICE_SMOOTHING
    )
    tour_price = (total.over(tour_window) + PRICE_SMOOTHING * type_price) / (
        count.over(tour_window) + PRICE_SMOOTHING
    )
    tour_prices = (
        bookings.groupBy("tenant_id", "tour_kind", "tour")
        .agg(
            zeroifnull(F.sum(log_price)).alias("prices"),
            F.count("label").alias("priced"),
        )
        .select("tenant_id", "tour_kind", "tour", tour_price.alias("tour_price"))
    )
    assembler = VectorAssembler(
        inputCols=["tour_price", "log_pax", "log_nights", "years_ago"],
        outputCol="features",
    )
    features_df = assembler.transform(
        bookings.join(tour_prices, ["tenant_id", "tour_kind", "tour"]).checkpoint()
    )
    # Disable standardisation so that regularisation prevents large coefficients on low-variance features.
    regression = LinearRegression(solver="normal", regParam=1e-3, standardization=False)
    model = regression.fit(features_df.filter(col("data_split") == "train"))

    clamped_prediction = least(
        greatest("prediction", lit(train_stats.least)), lit(train_stats.greatest)
    )
    return model.transform(features_df).select(
        *output_cols, exp(clamped_prediction).alias("expected_value")
    )
