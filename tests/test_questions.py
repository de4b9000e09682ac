"""Tests for glossary-based question parsing. The questions and phrases in this file are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest

from forwardbook.operators import questions
from forwardbook.schemas import QUESTION_PHRASES

GLOSSARY = [
    ("it", "filler", []),
    ("IT", "country_code", ["IT"]),
    ("Far South", "country_code", ["PE", "KE"]),
    ("far", "tag_name", ["Far"]),
    ("Peru", "country_code", ["PE"]),
    ("Escorted", "tour_type", ["Escorted"]),
    ("Wildlife", "tag_name", ["Wildlife"]),
    ("next month", "rdm", ["2"]),
    ("sales", "measure", ["booking_value"]),
    ("pax", "measure", ["no_of_pax"]),
    ("by tour", "group", ["tour_generic_code"]),
    ("by tour type", "group", ["tour_type"]),
    ("by tag", "group", ["tag_name"]),
    ("10% down", "below", ["10"]),
    ("not growing", "below", ["0"]),
    *[(word, "filler", []) for word in ("or", "versus", "VS", "for", "and")],
]
MALFORMED_GLOSSARY_ROWS = [
    ("", "filler", []),
    ("far  south", "filler", []),
    ("odd", "colour", ["red"]),
    ("odd", "measure", ["profit"]),
    ("odd", "below", ["100"]),
    ("odd", "group", []),
    ("odd", "tag_name", [None]),
    ("odd", "rdm", ["25"]),
    ("odd", "filler", ["more"]),
]
REJECTED_FIELDS = (None,) * 5


def reference_terms(question: str | None, glossary: list[tuple]) -> list[tuple]:
    words, terms = re.findall(r"[^ \t-\r.,;?!]+", question or ""), []
    while words:
        matches = [
            (-len(phrase), phrase != words[: len(phrase)], phrase_id, kind, meanings)
            for phrase_id, phrase, kind, meanings in glossary
            if phrase[0].lower() == words[0].lower()
            and " ".join(phrase).lower() == " ".join(words[: len(phrase)]).lower()
        ]
        neg_length, _, _, kind, meanings = min(
            matches, default=(-1, None, None, None, [])
        )
        terms.append((kind, meanings, " ".join(words[:-neg_length]).lower()))
        words = words[-neg_length:]
    return terms


def reference_interpretation(question: str | None, glossary: list[tuple]) -> tuple:
    terms = reference_terms(question, glossary)
    parsed = {
        name: set() for name in ("measure", "below", "group", "included", "excluded")
    }
    unclear = not terms
    ambiguous = False
    prev_kind = None
    negated = False
    connectives = set()
    for kind, meanings, text in terms:
        if kind == "filler":
            connectives.add(text)
            continue
        unclear |= prev_kind == "not" and kind not in questions.DIMENSIONS
        if kind in questions.DIMENSIONS:
            negated = prev_kind == "not" or (negated and prev_kind == kind)
            parsed["excluded" if negated else "included"] |= {
                f"{kind}={meaning}" for meaning in meanings
            }
            if prev_kind in questions.DIMENSIONS:
                ambiguous |= prev_kind != kind and bool(
                    connectives & {"or", "versus", "vs"}
                )
                parsed["group"] |= {kind} if connectives & {"versus", "vs"} else set()
        elif kind:
            parsed[kind] |= set(meanings)
        else:
            unclear |= text not in ("not", "except")
        prev_kind, connectives = kind or "not", set()
    measures, percentages, group_by, included, excluded = map(sorted, parsed.values())
    if unclear or prev_kind == "not":
        return "unclear", *REJECTED_FIELDS
    if ambiguous or len(measures) > 1 or len(percentages) > 1:
        return "ambiguous", *REJECTED_FIELDS
    if (
        sum(entry.startswith("tag_name=") for entry in included + excluded) > 1
        and "tag_name" not in group_by
    ):
        return "several_tags", *REJECTED_FIELDS
    threshold_pct = int(percentages[0]) if percentages else None
    return (
        "ok",
        [*measures, "booking_value"][0],
        threshold_pct,
        group_by,
        included,
        excluded,
    )


def interpret_questions(spark, texts: list[str | None]) -> list[tuple]:
    glossary_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate([*MALFORMED_GLOSSARY_ROWS, *GLOSSARY])],
        QUESTION_PHRASES,
    )
    questions_df = spark.createDataFrame(
        [*enumerate(texts)] * 2, "question_id long, question string"
    )
    return [
        row[1:]
        for row in questions.interpret_with_glossary(questions_df, glossary_df)
        .sort("question_id")
        .collect()
    ]


def test_interpretations_match_hand_computed_results(spark):
    south_filters = ["country_code=KE", "country_code=PE"]
    expected = {
        "it": ("ok", "booking_value", None, [], [], []),
        "It,IT;\tPAX!": ("ok", "no_of_pax", None, [], ["country_code=IT"], []),
        "far south by tour type": (
            "ok",
            "booking_value",
            None,
            ["tour_type"],
            south_filters,
            [],
        ),
        "not growing far by tour": (
            "ok",
            "booking_value",
            0,
            ["tour_generic_code"],
            ["tag_name=Far"],
            [],
        ),
        "except for Peru or far south Escorted": (
            "ok",
            "booking_value",
            None,
            [],
            ["tour_type=Escorted"],
            south_filters,
        ),
        "Peru vs for far south": (
            "ok",
            "booking_value",
            None,
            ["country_code"],
            south_filters,
            [],
        ),
        "Peru or not Escorted": (
            "ok",
            "booking_value",
            None,
            [],
            ["country_code=PE"],
            ["tour_type=Escorted"],
        ),
        "Escorted or Wildlife": ("ambiguous", *REJECTED_FIELDS),
        "10% down, not growing": ("ambiguous", *REJECTED_FIELDS),
        "sales and pax": ("ambiguous", *REJECTED_FIELDS),
        "Wildlife, not Wildlife": ("several_tags", *REJECTED_FIELDS),
        "sales not by tag": ("unclear", *REJECTED_FIELDS),
        "not not Peru": ("unclear", *REJECTED_FIELDS),
        "odd sales and pax": ("unclear", *REJECTED_FIELDS),
        " ?": ("unclear", *REJECTED_FIELDS),
        None: ("unclear", *REJECTED_FIELDS),
    }
    assert (
        dict(zip(expected, interpret_questions(spark, list(expected)), strict=True))
        == expected
    )


@pytest.mark.parametrize("broadcast_limit", [1_000_000, 0])
def test_random_questions_match_reference_implementation(
    spark, broadcast_limit, monkeypatch
):
    monkeypatch.setattr(questions, "BROADCAST_ROW_LIMIT", broadcast_limit)
    rng = random.Random(broadcast_limit)
    phrases = [*(row[0] for row in GLOSSARY), "not", "not", "Except", "south"]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(7))) for _ in range(3000)]
    glossary = [
        (phrase_id, phrase.split(), *rest)
        for phrase_id, (phrase, *rest) in enumerate(GLOSSARY)
    ]
    assert interpret_questions(spark, texts) == [
        reference_interpretation(text, glossary) for text in texts
    ]


def test_sample_questions_match_reference_implementation(spark, medium_dir):
    phrases = pq.read_table(f"{medium_dir}/question_phrases.parquet").to_pylist()
    glossary = [
        (row["phrase_id"], row["phrase"].split(" "), row["kind"], row["meanings"])
        for row in phrases
    ]
    question_rows = pq.read_table(f"{medium_dir}/questions.parquet").to_pylist()
    actual = questions.interpret_questions(spark, medium_dir).collect()
    expected = {
        row["question_id"]: reference_interpretation(row["question"], glossary)
        for row in question_rows
    }
    assert (
        len(actual) == len(expected) and {row[0]: row[1:] for row in actual} == expected
    )
