"""Parse natural-language questions into a measure, group-by columns, filters and exclusions, or a rejection reason.

Questions are tokenised from left to right using greedy longest match. This produces *terms*, each with
a ``kind`` and ``meanings``. Term order determines how they relate:

* 'not' and 'except' negate the consecutive filters of one kind that follow them.
* 'or', 'versus' and 'vs' connect adjacent filters. Values of one kind are summed by default, and 'versus' groups by
  that kind. Filters of different kinds are combined with AND, so a connector between them is rejected.

Filler words are otherwise ignored. All questions are matched against all phrases in one join on the first word.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    greatest,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from forwardbook.functions.rules import HORIZON_MONTHS
from forwardbook.schemas import QUESTION_PHRASES, QUESTIONS
from forwardbook.sources.store import BROADCAST_ROW_LIMIT

# The snapshot columns that a question can filter on or group by.
DIMENSIONS = ["rdm", "tour_type", "tour_generic_code", "country_code", "tag_name"]
NEGATIONS = ["not", "except"]
COMPARISONS = ["versus", "vs"]
ALTERNATIVES = ["or"]
TERMS = "array<struct<start: int, end: int, kind: string, meanings: array<string>, words: string>>"
GLOSSARY_WORD = r"[^\x20\x09-\x0D.,;?!]+"


def lowercase_words(words: Column | str) -> Column:
    return transform(words, lambda word: lower(word))


def with_terms(questions: DataFrame, matches: DataFrame) -> DataFrame:
    """Add a ``terms`` column to questions that have ``words``, using the best phrase match starting at each word.

    ``matches`` has question_id, start, length, kind and meanings. Each unmatched word becomes its own
    term, of kind 'negation' or 'unknown'. A term's ``words`` preserve the original spelling and case.
    """
    match = struct("start", "length", "kind", "meanings")
    matches_by_question = matches.groupBy("question_id").agg(
        collect_list(match).alias("matches")
    )

    def build_term(word: Column, index: Column) -> Column:
        phrase = get(F.filter("matches", lambda match: match.start == index), 0)
        length = coalesce(phrase.length, lit(1))
        return struct(
            index.alias("start"),
            (index + length).alias("end"),
            coalesce(
                phrase.kind,
                when(lower(word).isin(NEGATIONS), "negation"),
                lit("unknown"),
            ).alias("kind"),
            coalesce(phrase.meanings, array()).alias("meanings"),
            array_join(F.slice("words", index + 1, length), " ").alias("words"),
        )

    def append_non_overlapping(acc: Column, term: Column) -> Column:
        overlaps_previous = term.start < try_element_at(acc, lit(-1))["end"]
        return when(overlaps_previous, acc).otherwise(array_append(acc, term))

    terms = aggregate(
        transform("words", build_term), array().cast(TERMS), append_non_overlapping
    )
    return (
        questions.join(matches_by_question, "question_id", "left")
        .withColumn("terms", terms)
        .drop("matches")
    )


def with_interpretation(questions: DataFrame) -> DataFrame:
    """Add the query fields parsed from ``terms``, and a ``status``: 'unclear', 'ambiguous', 'several_tags' or 'ok'.

    ``included`` and ``excluded`` are arrays of (``kind``, ``meaning``) structs. These, ``group_by``, ``measures`` and
    ``percentages`` are deduplicated and sorted. ``unknown_words`` preserves input order.
    """

    def annotate_term(term: Column, index: Column) -> Column:
        prev_term = get("said", index - 1)
        next_term = get("said", index + 1)
        fillers = F.filter(
            "terms",
            lambda filler: (filler.start >= prev_term["end"])
            & (filler.start < term.start),
        )
        connectors = when(
            prev_term.kind.isin(DIMENSIONS) & term.kind.isin(DIMENSIONS),
            lowercase_words(fillers["words"]),
        )
        other_kind_terms = F.filter(
            F.slice("said", 1, index), lambda earlier: earlier.kind != term.kind
        )
        has_connector = arrays_overlap(connectors, lit([*COMPARISONS, *ALTERNATIVES]))
        is_dangling_negation = (term.kind == "negation") & ~next_term.kind.isin(
            DIMENSIONS
        ).eqNullSafe(True)
        return struct(
            term.kind.alias("kind"),
            term.meanings.alias("meanings"),
            try_element_at(other_kind_terms, lit(-1))
            .kind.eqNullSafe("negation")
            .alias("is_negated"),
            arrays_overlap(connectors, lit(COMPARISONS))
            .eqNullSafe(True)
            .alias("is_compared"),
            (has_connector & (prev_term.kind != term.kind))
            .eqNullSafe(True)
            .alias("crosses_kinds"),
            (is_dangling_negation | (term.kind == "unknown")).alias("is_unclear"),
        )

    def deduplicate_and_sort(values: Column) -> Column:
        return sort_array(array_distinct(values))

    def get_meanings(kind: str) -> Column:
        return flatten(F.filter("said", lambda term: term.kind == kind)["meanings"])

    def build_filters(negated: bool) -> Column:
        def build_entries(term: Column) -> Column:
            return transform(
                term.meanings,
                lambda value: struct(term.kind.alias("kind"), value.alias("meaning")),
            )

        filter_terms = F.filter(
            "said",
            lambda term: term.kind.isin(DIMENSIONS) & (term.is_negated == negated),
        )
        return deduplicate_and_sort(flatten(transform(filter_terms, build_entries)))

    compared_dimensions = F.filter("said", lambda term: term.is_compared)["kind"]
    tag_filters = F.filter(
        concat("included", "excluded"), lambda entry: entry.kind == "tag_name"
    )
    has_conflicts = greatest(size("measures"), size("percentages")) > 1
    status = (
        when((size("terms") == 0) | array_contains("said.is_unclear", True), "unclear")
        .when(has_conflicts | array_contains("said.crosses_kinds", True), "ambiguous")
        .when(
            (size(tag_filters) > 1) & ~array_contains("group_by", "tag_name"),
            "several_tags",
        )
        .otherwise("ok")
    )
    parsed_fields = {
        "measures": deduplicate_and_sort(get_meanings("measure")),
        "percentages": deduplicate_and_sort(
            get_meanings("below").try_cast("array<decimal(10,4)>")
        ),
        "group_by": deduplicate_and_sort(
            concat(get_meanings("group"), compared_dimensions)
        ),
        "included": build_filters(negated=False),
        "excluded": build_filters(negated=True),
        "unknown_words": F.filter("terms", lambda term: term.kind == "unknown")[
            "words"
        ],
    }
    return (
        questions.withColumn(
            "said", F.filter("terms", lambda term: term.kind != "filler")
        )
        .withColumn("said", transform("said", annotate_term))
        .withColumns(parsed_fields)
        .withColumn("status", status)
        .drop("said")
    )


def filter_valid_phrases(glossary: DataFrame) -> DataFrame:
    """Keep glossary rows whose words are separated by single spaces and whose meanings are valid for their kind."""
    kind = col("kind")
    count = size("meanings")
    first_meaning = get("meanings", 0)
    valid_months = [str(month) for month in range(1, HORIZON_MONTHS + 1)]
    has_valid_meanings = (
        when(
            kind == "rdm",
            (count > 0) & forall("meanings", lambda month: month.isin(valid_months)),
        )
        .when(
            kind.isin(DIMENSIONS),
            (count > 0) & forall("meanings", lambda value: value.isNotNull()),
        )
        .when(
            kind == "measure",
            (count == 1) & first_meaning.isin("booking_value", "no_of_pax"),
        )
        .when(kind == "group", (count == 1) & first_meaning.isin(DIMENSIONS))
        .when(kind == "below", (count == 1) & first_meaning.rlike(r"\A[0-9]{1,2}\z"))
        .when(kind == "filler", count == 0)
    )
    return glossary.filter(
        has_valid_meanings & col("phrase").rlike(r"\A\S++( \S++)*+\z")
    )


def interpret_with_glossary(questions: DataFrame, glossary: DataFrame) -> DataFrame:
    """Parse ``questions`` using only the given ``glossary`` (phrase_id, phrase, kind, meanings).

    Words are split on ASCII whitespace and '.,;?!', and matched case-insensitively. Ties between phrases of equal
    length are broken by exact-case match, then by lowest ``phrase_id``. Malformed phrases are ignored.

    Returns one row per ``question_id``. Unless ``status`` is 'ok', the parsed fields are null rather than guessed:
    'unclear' means no words, an unmatched word or a dangling negation; 'ambiguous' means multiple measures or
    percentages, or a connector between filters of different kinds; 'several_tags' means it would sum across tags.
    """
    phrases = filter_valid_phrases(glossary).withColumn(
        "phrase_words", split("phrase", " ")
    )
    phrases = phrases.withColumn("first_word", lower(get("phrase_words", 0)))
    if phrases.count() <= BROADCAST_ROW_LIMIT:
        phrases = broadcast(phrases)
    words = regexp_extract_all(
        coalesce(F.max("question"), lit("")), lit(GLOSSARY_WORD), 0
    )
    question_words = questions.groupBy("question_id").agg(words.alias("words"))

    length = size("phrase_words")
    candidate_words = F.slice("words", col("start") + 1, length)
    precedence = struct(-length, candidate_words != col("phrase_words"), "phrase_id")
    matches = (
        question_words.select(
            "*", posexplode(lowercase_words("words")).alias("start", "first_word")
        )
        .join(phrases, "first_word")
        .filter(lowercase_words(candidate_words) == lowercase_words("phrase_words"))
        .groupBy("question_id", "start")
        .agg(
            min_by(
                struct(length.alias("length"), "kind", "meanings"), precedence
            ).alias("best")
        )
        .select("question_id", "start", "best.*")
    )

    def format_filters(col_name: str) -> Column:
        return sort_array(
            transform(col_name, lambda entry: concat_ws("=", entry.kind, entry.meaning))
        )

    parsed_fields = {
        "measure_name": coalesce(get("measures", 0), lit("booking_value")),
        "below_pct": get("percentages", 0).cast("int"),
        "group_by": col("group_by"),
        "included": format_filters("included"),
        "excluded": format_filters("excluded"),
    }
    output_cols = [
        when(col("status") == "ok", value).alias(name)
        for name, value in parsed_fields.items()
    ]
    return with_interpretation(with_terms(question_words, matches)).select(
        "question_id", "status", *output_cols
    )


def interpret_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``questions`` with the ``question_phrases`` glossary, returning each parsed query or rejection reason."""
    questions = spark.read.schema(QUESTIONS).parquet(f"{data_dir}/questions.parquet")
    return interpret_with_glossary(
        questions,
        spark.read.schema(QUESTION_PHRASES).parquet(
            f"{data_dir}/question_phrases.parquet"
        ),
    )
