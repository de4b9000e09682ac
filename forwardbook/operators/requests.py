"""Batch processing of parameterised report requests and natural-language questions.

Requests and questions are joined to shared aggregates instead of being evaluated individually, so the
bookings are read once regardless of the number of requests.
"""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    create_map,
    date_format,
    date_from_unix_date,
    exists,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    sequence,
    size,
    struct,
    transform,
    trunc,
    unix_date,
    upper,
    when,
)

from forwardbook.functions.rules import (
    HORIZON_MONTHS,
    REPORT_DATE,
    same_day_across_years,
    variance_pct,
)
from forwardbook.operators.bookings import build_facts
from forwardbook.operators.positions import build_position_events, build_position_spans
from forwardbook.operators.questions import (
    DIMENSIONS,
    lowercase_words,
    filter_valid_phrases,
    with_interpretation,
    with_terms,
)
from forwardbook.operators.reports import (
    MEASURES,
    check_tenant_readiness,
    yoy_aggregates,
)
from forwardbook.plans.snapshots import snapshot_country, snapshot_country_tag
from forwardbook.schemas import (
    COUNTRY_COLUMNS,
    COUNTRY_FEED,
    HEADER_FEED,
    MONEY_TOTAL,
    QUESTION_PHRASES,
    QUESTIONS,
    REPORT_REQUESTS,
    TAG_FEED,
    VERSION_KEY,
)
from forwardbook.sources.store import (
    BROADCAST_ROW_LIMIT,
    COUNTRY_SNAPSHOT,
    TAG_SNAPSHOT,
    ensure_checkpoint_dir,
    new_output_dir,
    read_table,
)

DIMENSION_FILTERS = ["tour_type", "tour_generic_code", "country_code"]
FILTERS = [*DIMENSION_FILTERS, "tag_name"]
# Maps each dimension to its display column in a breakdown.
BREAKDOWNS = {name: name for name in DIMENSIONS} | {"rdm": "departure_month"}
# Deduplication and join key: questions that match on these columns share the same aggregates, regardless of wording.
MEANING = ["tenant_id", "included", "excluded", "group_by"]

WORD = r"[0-9]+\.[0-9]+|[\p{L}\p{M}\p{N}]+|%"
NUMBER = r"\A[0-9]{1,4}(\.[0-9]{1,4})?\z"
# Built-in vocabulary, available without a glossary. Each entry holds a kind, a meaning, and the alternatives for
# each part of the phrase. '#' is a numeric placeholder, and the matched number becomes the meaning.
WORDING = [
    ("measure", "booking_value", "value|worth|revenue|sales"),
    ("measure", "no_of_pax", "|how many", "pax|passengers|travellers|travelers|people"),
    (
        "group",
        "rdm",
        "by|per|each|which|departure|by departure|per departure|which departure",
        "month|months",
    ),
    (
        "group",
        "country_code",
        "by|per|each|which",
        "country|countries|destination|destinations",
    ),
    ("group", "tour_type", "by|per|each|which", "tour type|tour types"),
    ("group", "tour_generic_code", "by|per|each|which", "tour|tours"),
    ("group", "tag_name", "by|per|each|which", "tag|tags|theme|themes"),
    ("rdm", "1", "this month"),
    ("rdm", "2", "next month"),
    (
        "months_ahead",
        "#",
        "|over the",
        "next|coming",
        "#",
        "month|months|departure months",
    ),
    (
        "below",
        "#",
        "below|down|behind|trail|trails",
        "|by",
        "|more than",
        "#",
        "%|percent",
    ),
    ("below", "#", "|more than|over", "#", "%|percent", "below|down|behind"),
    (
        "filler",
        "",
        "a|against|all|and|are|booked|booking|bookings|compare|compared|departing|departures|do|does",
    ),
    (
        "filler",
        "",
        "doing|for|forward|give|have|holidays|how|how much|in|is|it|last year|list|look|looking|me|of",
    ),
    (
        "filler",
        "",
        "on|or|our|overall|please|position|s|show|tag|tagged|the|to|total|tour|tours|trips|versus|vs",
    ),
    ("filler", "", "we|what|where|with|year on year|yoy"),
]
# Phrase origins in ascending order of precedence, used when several phrases match the same tokens.
FROM_SNAPSHOTS, FROM_WORDING, FROM_GLOSSARY = range(3)


def totals_by_measure() -> Column:
    """Pack the ``yoy_aggregates`` columns into one struct per measure, so each request can select its measure."""
    return array(
        *[
            struct(
                lit(measure).alias("measure_name"),
                col(f"current_{measure}").cast(MONEY_TOTAL).alias("current_total"),
                col(f"prior_{measure}").cast(MONEY_TOTAL).alias("prior_total"),
            )
            for measure in MEASURES
        ]
    )


def yoy_report_requests(
    spark: SparkSession, data_dir: str, default_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the current-year total, prior-year total and variance for each request in ``report_requests``.

    A request specifies a tenant and, optionally, a date, a measure, a number of departure months, and filters on
    tour type, tour, country and tag. Its status is 'invalid' if a parameter fails validation,
    'several_tags' if it asks for a total across tags, and otherwise 'ok'.

    Each combination of filters is a *series*. Daily fact deltas are aggregated at the finest grain,
    rolled up to the requested series, and converted to date ranges. Each distinct query is then joined to
    those ranges on its current and prior-year dates.
    """
    headers = spark.read.schema(HEADER_FEED).parquet(f"{data_dir}/header_feed.parquet")
    countries = spark.read.schema(COUNTRY_FEED).parquet(
        f"{data_dir}/country_feed.parquet"
    )
    tags = spark.read.schema(TAG_FEED).parquet(f"{data_dir}/tag_feed.parquet")
    raw_requests = spark.read.schema(REPORT_REQUESTS).parquet(
        f"{data_dir}/report_requests.parquet"
    )

    is_valid = (
        col("tenant_id").isNotNull()
        & col("measure_name").isin(*MEASURES)
        & col("months_ahead").between(1, HORIZON_MONTHS)
    )
    status = (
        when(~is_valid, "invalid")
        .when(size("tag_names") > 1, "several_tags")
        .otherwise("ok")
    )
    # In a series, null means "not filtered". Wrapping the filters in a struct makes the join key null-safe.
    series = struct(*DIMENSION_FILTERS, get("tag_names", 0).alias("tag_name"))
    requests = raw_requests.withColumns(
        {
            "snapshot_date": coalesce("snapshot_date", lit(default_date)),
            "measure_name": coalesce("measure_name", lit("value")),
            "months_ahead": coalesce("months_ahead", lit(HORIZON_MONTHS)),
            "tag_names": array_distinct(array_compact("tag_names")),
        }
    ).withColumns({"status": status, "series": when(status == "ok", series)})
    query_key = ["tenant_id", "series", "snapshot_date", "months_ahead"]
    queries = requests.filter(col("status") == "ok").select(*query_key).distinct()
    requested_series = queries.select("tenant_id", "series").distinct()
    # Collect the date range as epoch days, since requested dates may fall outside the range Python supports.
    epoch_day = unix_date("snapshot_date")
    # A shape is a boolean mask indicating which of the four filters are set.
    shape = array(*[col("series")[name].isNotNull() for name in FILTERS])
    series_count, shapes, *day_range = queries.agg(
        count_distinct("tenant_id", "series"),
        collect_set(shape),
        F.min(epoch_day),
        F.max(epoch_day),
    ).first()
    min_date, max_date = [date_from_unix_date(lit(day or 0)) for day in day_range]

    # Explode each fact into one row with a null tag, plus one row for each of its booking's tags.
    version_tags = tags.groupBy(*VERSION_KEY).agg(collect_set("tag_name").alias("tags"))
    facts = (
        build_facts(headers, countries, COUNTRY_COLUMNS)
        .join(version_tags, VERSION_KEY, "left")
        .withColumn(
            "tag_name", explode_outer(array_append("tags", lit(None).cast("string")))
        )
    )
    is_set = {name: col("shape")[index] for index, name in enumerate(FILTERS)}
    events = (
        build_position_events(facts, FILTERS, add_months(min_date, -12), max_date)
        .withColumn("shape", explode(lit(sorted(shapes)).cast("array<array<boolean>>")))
        .filter(is_set["tag_name"] == col("tag_name").isNotNull())
    )
    for name in DIMENSION_FILTERS:
        events = events.filter(~is_set[name] | col(name).isNotNull())
    events = events.withColumn(
        "series",
        struct(*[when(is_set[name], col(name)).alias(name) for name in FILTERS]),
    )
    if series_count <= BROADCAST_ROW_LIMIT:
        # Prune unrequested series before the shuffle. Above the broadcast limit, the later join drops them instead.
        events = events.join(
            broadcast(requested_series), ["tenant_id", "series"], "left_semi"
        )
    spans = build_position_spans(
        events.groupBy("tenant_id", "series", "departure_month", "from_date").agg(
            F.sum("rows").alias("rows"),
            F.sum("value").alias("value"),
            F.sum("pax").alias("pax"),
        )
    )

    lookups = (
        queries.withColumn(
            "day", explode(array("snapshot_date", add_months("snapshot_date", -12)))
        )
        .withColumn("months_on", explode(sequence(lit(0), col("months_ahead") - 1)))
        .withColumn("departure_month", add_months(trunc("day", "month"), "months_on"))
    )
    # Join skew is limited because rows per key are bounded by the date range, not by request or booking volume:
    # two years of spans on one side, and the distinct queries for those dates on the other.
    totals = (
        lookups.join(spans, ["tenant_id", "series", "departure_month"])
        .filter(col("day").between(col("from_date"), col("to_date")))
        .groupBy(*query_key)
        .agg(*yoy_aggregates(col("day") == col("snapshot_date")))
        .select(*query_key, inline(totals_by_measure()))
    )
    default_total = when(col("status") == "ok", 0)
    return (
        requests.select("request_id", "status", "measure_name", *query_key)
        .distinct()
        .join(totals, [*query_key, "measure_name"], "left")
        .select(
            "request_id",
            "status",
            coalesce("current_total", default_total).alias("current_total"),
            coalesce("prior_total", default_total).alias("prior_total"),
            variance_pct(col("current_total"), col("prior_total")).alias(
                "variance_pct"
            ),
        )
    )


def build_phrase_lookup(position: DataFrame, glossary: DataFrame | None) -> DataFrame:
    """Return every recognised phrase, tokenised as ``phrase_words``, with its ``kind``, ``meanings`` and ``origin``.

    Names from ``position`` are scoped to their tenant (``owner``). Among spelling variants, the one with the
    highest booking value is kept.
    """
    phrase_tokens = regexp_extract_all("phrase", lit(WORD), 0).alias("phrase_words")
    phrase_sources = [("country_code", "country_name"), *zip(FILTERS, FILTERS)]
    entries = [
        struct(
            lit(kind).alias("kind"),
            col(kind).alias("value"),
            col(phrase_col).alias("phrase"),
        )
        for kind, phrase_col in phrase_sources
    ]
    snapshot_phrases = (
        position.select(
            col("tenant_id").alias("owner"), "booking_value", inline(array(*entries))
        )
        .filter(col("value").isNotNull())
        .groupBy("owner", "kind", "value", "phrase")
        .agg(F.sum("booking_value").alias("weight"))
        .groupBy("owner", regexp_extract_all(lower("phrase"), lit(WORD), 0))
        .agg(
            F.max(
                struct(
                    "weight", "kind", array("value").alias("meanings"), phrase_tokens
                )
            ).alias("name")
        )
        .select(
            "owner",
            "name.kind",
            "name.meanings",
            "name.phrase_words",
            lit(FROM_SNAPSHOTS).alias("origin"),
        )
    )
    builtin_phrases = position.sparkSession.createDataFrame(
        [
            (None, kind, [meaning], " ".join(parts).split(), FROM_WORDING)
            for kind, meaning, *choices in WORDING
            for parts in product(*(choice.split("|") for choice in choices))
        ],
        "owner string, kind string, meanings array<string>, phrase_words array<string>, origin int",
    )
    phrases = snapshot_phrases.unionByName(builtin_phrases)
    if glossary is not None:
        glossary_phrases = filter_valid_phrases(glossary).select(
            "kind", "meanings", phrase_tokens, lit(FROM_GLOSSARY).alias("origin")
        )
        phrases = phrases.unionByName(glossary_phrases, allowMissingColumns=True)
    return phrases


def parse_questions(questions: DataFrame, phrases: DataFrame) -> DataFrame:
    """Match questions against the phrases from ``build_phrase_lookup`` and add the ``with_interpretation`` columns.

    Matching is case-insensitive except for short codes: 'IN' is a country, and 'in' is not. In an all-uppercase
    question, such tokens are ambiguous and treated as unknown. Month counts beyond the horizon are also unknown.
    """

    def normalise_tokens(tokens: Column) -> Column:
        return transform(
            tokens, lambda token: regexp_replace(lower(token), NUMBER, "#")
        )

    phrases = phrases.withColumn(
        "first_word", get(normalise_tokens(col("phrase_words")), 0)
    ).checkpoint()
    if phrases.count() <= BROADCAST_ROW_LIMIT:
        phrases = broadcast(phrases)
    questions = questions.withColumn(
        "words", regexp_extract_all(coalesce("question", lit("")), lit(WORD), 0)
    )

    phrase = col("phrase_words")
    length = size("phrase_words")
    ngram = F.slice("words", col("start") + 1, length)
    # Three-letter glossary codes are assumed not to collide with common words. Snapshot names have no such guarantee.
    code_pattern = when(col("origin") == FROM_GLOSSARY, r"\A[A-Z]{1,2}\z").otherwise(
        r"\A[A-Z]{1,3}\z"
    )
    is_code = rlike(array_join(phrase, " "), code_pattern)
    is_match = when(is_code, ngram == phrase).otherwise(
        lowercase_words(phrase).isin(lowercase_words(ngram), normalise_tokens(ngram))
    )
    numbers = F.filter(ngram, lambda token: token.rlike(NUMBER))
    meanings = when(array_contains(phrase, "#"), numbers).otherwise(col("meanings"))
    # Taking the max of these structs selects the longest match, breaking ties by exact code and then by origin.
    precedence = [length.alias("length"), is_code.alias("is_code"), "origin"]
    match = struct("start", *precedence, "kind", meanings.alias("meanings"))
    is_uppercase = col("question") == upper("question")
    may_be_common_word = is_uppercase & (
        ~col("kind").isin(FILTERS) | (F.length("first_word") <= 2)
    )
    matches = (
        questions.select(
            "*", posexplode(normalise_tokens(col("words"))).alias("start", "first_word")
        )
        .join(phrases, "first_word")
        .filter((col("owner").isNull() | (col("owner") == col("tenant_id"))) & is_match)
        .groupBy("question_id", "start")
        .agg(F.max(match).alias("best"), bool_or(may_be_common_word).alias("unsure"))
        .filter(~(col("best.is_code") & col("unsure")))
        .select("question_id", "best.*")
    )
    # Expand "next N months" into an rdm filter on months 1 to N.
    is_month_range = col("kind") == "months_ahead"
    month_count = get("meanings", 0).try_cast("int")
    expanded_meanings = when(
        is_month_range, sequence(lit(1), month_count).cast("array<string>")
    ).otherwise(col("meanings"))
    matches = matches.filter(
        ~is_month_range | month_count.between(1, HORIZON_MONTHS)
    ).withColumns(
        {
            "kind": when(is_month_range, "rdm").otherwise(col("kind")),
            "meanings": expanded_meanings,
        }
    )
    return with_interpretation(with_terms(questions, matches))


def get_dimension_values(entries_col: str, dimension: str) -> Column:
    return F.filter(entries_col, lambda entry: entry.kind == dimension)["meaning"]


def look_up_answers(
    questions: DataFrame, position: DataFrame, snapshot_date: date
) -> DataFrame:
    """Return current and prior-year totals per distinct ``MEANING`` key, combination of ``items`` and measure.

    A question expands to one *series* for each combination of its filter values. For a dimension with only
    exclusions, the excluded series are subtracted from the unfiltered series. This also applies to tags: excluding
    a tag subtracts its total in the tag snapshot from the country snapshot total.
    """

    def with_sign(values: Column, sign: int) -> Column:
        return transform(
            values, lambda value: struct(value.alias("value"), lit(sign).alias("sign"))
        )

    lookups = questions.select(*MEANING).distinct().withColumn("sign", lit(1))
    for name in FILTERS:
        included = get_dimension_values("included", name)
        excluded = get_dimension_values("excluded", name)
        complement = concat(
            with_sign(array(lit(None).cast("string")), 1), with_sign(excluded, -1)
        )
        signed_values = when(
            size(included) > 0, with_sign(array_except(included, excluded), 1)
        ).otherwise(complement)
        lookups = lookups.withColumn("part", explode(signed_values))
        lookups = lookups.withColumns(
            {name: col("part.value"), "sign": col("sign") * col("part.sign")}
        )

    # A shape identifies which dimensions are filtered and which are grouped by. There are at most 512 per tenant.
    shapes = lookups.select(
        "tenant_id",
        "group_by",
        *[col(name).isNotNull().alias(f"by_{name}") for name in FILTERS],
        (col("tag_name").isNotNull() | array_contains("group_by", "tag_name")).alias(
            "has_tags"
        ),
    ).distinct()
    if shapes.count() <= BROADCAST_ROW_LIMIT:
        shapes = broadcast(shapes)
    display_values = create_map(
        *[
            expr
            for name, column in BREAKDOWNS.items()
            for expr in (lit(name), col(column))
        ]
    )
    series_rows = position.join(shapes, ["tenant_id", "has_tags"]).withColumn(
        "items", transform("group_by", lambda name: display_values[name])
    )
    for name in FILTERS:
        is_set = col(f"by_{name}")
        series_rows = series_rows.filter(~is_set | col(name).isNotNull()).withColumn(
            name, when(is_set, col(name))
        )
    additive_cols = ("booking_value", "no_of_pax", "rows")
    series_totals = (
        series_rows.withColumn("rows", lit(1))
        .groupBy(
            "tenant_id",
            struct(*FILTERS).alias("series"),
            "group_by",
            "items",
            "snapshot_date",
            "rdm",
        )
        .agg(*[F.sum(name).alias(name) for name in additive_cols])
    )

    included_months = get_dimension_values("included", "rdm")
    excluded_months = get_dimension_values("excluded", "rdm")
    rdm = col("rdm").cast("string")
    month_filter = (
        (size(included_months) == 0) | array_contains(included_months, rdm)
    ) & ~array_contains(excluded_months, rdm)
    total_cols = [
        col(f"{year}_{measure}")
        for year in ("current", "prior")
        for measure in MEASURES
    ]
    return (
        lookups.withColumn("series", struct(*FILTERS))
        .join(series_totals, ["tenant_id", "series", "group_by"])
        .filter(month_filter)
        .withColumns({name: col(name) * col("sign") for name in additive_cols})
        .groupBy(*MEANING, "items")
        .agg(
            *yoy_aggregates(col("snapshot_date") == snapshot_date),
            F.sum("rows").alias("rows"),
        )
        # Drop excluded items, whose signed row counts and totals net to zero.
        .filter(exists(array("rows", *total_cols), lambda total: total != 0))
        .select(*MEANING, "items", inline(totals_by_measure()))
    )


def answer_questions(
    questions: DataFrame,
    store: str,
    snapshot_date: date = REPORT_DATE,
    glossary: DataFrame | None = None,
) -> DataFrame:
    """Answer questions (``question_id``, ``tenant_id``, ``question``) from a store's two snapshot tables.

    A question such as "How many passengers for Walking in Peru over the next 6 months, by month?" or
    "Which months is Peru more than 10% below last year?" returns one row per ``item`` of its breakdown, or
    a single row with a null item for a total or when nothing matches. "Escorted versus Tailored, by month, not
    tagged Walking" has two breakdown dimensions and an exclusion. Each item joins the dimension values with ' | '.

    A question may use the names in its tenant's snapshots, the built-in ``WORDING``, and the phrases of a
    ``glossary`` (phrase, kind, meanings), such as regions and synonyms. Duplicate rows are ignored.

    Unresolvable questions are flagged by status: 'not_built' if the tenant is unknown or lacks a snapshot for either
    year, 'not_understood' if a word is unknown or the question is ambiguous, as with 'or' between a tour
    and a tag, and 'several_tags' if the answer would sum across tags. The snapshots do not store booking counts, so
    questions that ask for them are 'not_understood'.
    """
    spark = questions.sparkSession
    ensure_checkpoint_dir(spark)
    # Older snapshots only extend the vocabulary, so that a country with no recent sales is recognised and returns 0.
    dates = same_day_across_years(snapshot_date)
    ready_tenants = [
        tenant
        for tenant, is_ready in check_tenant_readiness(spark, store, dates[:2]).items()
        if is_ready
    ]
    by_country = read_table(
        spark, store, COUNTRY_SNAPSHOT, ready_tenants, dates
    ).withColumn("has_tags", lit(False))
    by_tag = read_table(spark, store, TAG_SNAPSHOT, ready_tenants, dates).withColumn(
        "has_tags", lit(True)
    )
    position = by_country.unionByName(by_tag, allowMissingColumns=True).withColumn(
        "departure_month",
        date_format(add_months(lit(snapshot_date), col("rdm") - 1), "yyyy-MM"),
    )

    status = (
        when(~col("tenant_id").isin(ready_tenants).eqNullSafe(True), "not_built")
        .when(col("status").isin("unclear", "ambiguous"), "not_understood")
        .otherwise(col("status"))
    )
    breakdown_label = replace(
        array_join("group_by", ", "), lit("rdm"), lit(BREAKDOWNS["rdm"])
    )
    parsed_questions = (
        parse_questions(
            questions.select(*QUESTIONS.fieldNames()).distinct(),
            build_phrase_lookup(position, glossary),
        )
        .withColumns(
            {
                "status": status,
                "measure_name": when(
                    array_contains("measures", "no_of_pax"), "pax"
                ).otherwise("value"),
                "breakdown": when(size("group_by") > 0, breakdown_label).otherwise(
                    "total"
                ),
                "shortfall_pct": get("percentages", 0),
            }
        )
        .drop("words", "terms")
        .checkpoint()
    )
    valid_questions = parsed_questions.filter(col("status") == "ok")
    item = when(size("items") > 1, array_join("items", " | ", "")).otherwise(
        get("items", 0)
    )

    yoy_position = position.filter(col("snapshot_date").isin(dates[:2]))
    current = col("current_total")
    prior = col("prior_total")
    threshold = col("shortfall_pct")
    answers = (
        valid_questions.join(
            look_up_answers(valid_questions, yoy_position, snapshot_date),
            [*MEANING, "measure_name"],
        )
        .filter(
            threshold.isNull()
            | ((prior > 0) & (current * 100 < prior * (100 - threshold)))
        )
        .select("question_id", item.alias("item"), "current_total", "prior_total")
    )
    default_total = when(
        (col("status") == "ok") & (col("breakdown") == "total") & threshold.isNull(), 0
    )
    return parsed_questions.join(answers, "question_id", "left").select(
        "question_id",
        "question",
        "status",
        array_join("unknown_words", " ").alias("unknown_words"),
        "measure_name",
        "breakdown",
        "item",
        coalesce(current, default_total).alias("current_total"),
        coalesce(prior, default_total).alias("prior_total"),
        variance_pct(current, prior).alias("variance_pct"),
    )


def answer_text_questions(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    snapshot_date: date = REPORT_DATE,
) -> DataFrame:
    """Build both snapshots from the feeds and answer ``questions``, using ``question_phrases`` as the glossary."""
    store = store or new_output_dir(spark, "store")
    questions = spark.read.schema(QUESTIONS).parquet(f"{data_dir}/questions.parquet")
    glossary = spark.read.schema(QUESTION_PHRASES).parquet(
        f"{data_dir}/question_phrases.parquet"
    )

    snapshot_country(spark, data_dir, store, snapshot_date)
    snapshot_country_tag(spark, data_dir, store, snapshot_date)
    return answer_questions(questions, store, snapshot_date, glossary)
