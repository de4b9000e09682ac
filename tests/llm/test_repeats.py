import random
from hashlib import sha256
from itertools import groupby

import pytest
import xxhash

from forwardbook.llm import repeats
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def reference_remove_repeats(texts: dict, window: int, by_words: bool) -> dict:
    """Return (original length, removed length, removed spans, remaining content) for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        raw = (texts[doc_id] or "").encode()
        symbols = tuple(raw.split()) if by_words else raw
        removal_mask, ngrams = bytearray(len(symbols)), set() if by_words else seen
        for start in range(len(symbols) - window + 1):
            if symbols[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            ngrams.add(symbols[start : start + window])
        if by_words:
            seen |= ngrams
        runs = [
            list(run)
            for removed, run in groupby(
                range(len(removal_mask)), removal_mask.__getitem__
            )
            if removed
        ]
        remaining = [
            symbol for symbol, removed in zip(symbols, removal_mask) if not removed
        ]
        remaining = b" ".join(remaining).decode() if by_words else bytes(remaining)
        results[doc_id] = (
            len(symbols),
            sum(removal_mask),
            [(run[0], run[-1] + 1) for run in runs],
            remaining,
        )
    return results


def run_remove_repeats(docs, window: int, by_words: bool) -> dict:
    remove_repeats = (
        repeats.remove_repeated_passages if by_words else repeats.remove_repeated_bytes
    )
    rows = remove_repeats(docs, window).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {
        doc_id: (size, removed, [tuple(span) for span in spans], remaining)
        for doc_id, size, removed, spans, remaining in rows
    }


def make_overlapping_texts(seed: int) -> dict:
    """Build texts from overlapping slices of a few sources, repeating patterns and a frequent boilerplate line."""
    rng = random.Random(seed)
    sources = [
        generate_text(seed + i, 400, vocab_size)
        for i, vocab_size in enumerate([2, 3, 50, 5000])
    ]
    texts = {}
    for doc_id in rng.sample(range(-500, 500), 150):
        parts = [generate_text(99, 70)] * (doc_id % 3 == 0)
        for _ in range(rng.randrange(6)):
            start = rng.randrange(1000)
            parts.append(rng.choice(sources)[start : start + rng.randrange(60, 420)])
            parts.append(
                rng.choice(
                    ["", "é", "a" * 130, "ab " * 55, generate_text(rng.random(), 30)]
                )
            )
        texts[doc_id] = "".join(parts)
    return texts


def test_passage_removal_requires_fifty_word_match_in_earlier_document(spark):
    passage = generate_text(1, 50)
    inner_repeat = generate_text(2, 60)
    texts = {
        1: f"{passage} x {inner_repeat} y {inner_repeat}",
        2: "a\n" + passage.replace(" ", "\t ") + " b",
        3: passage.partition(" ")[2],
    }
    result = run_remove_repeats(
        documents(spark, list(texts.items())), 50, by_words=True
    )
    assert result[1] == (172, 0, [], texts[1])
    assert result[2] == (52, 50, [(1, 51)], "a b")
    assert result[3] == (49, 0, [], texts[3])


def test_byte_removal_requires_hundred_byte_match_and_allows_self_overlap(spark):
    snippet = generate_text(1, 50)[:100]
    texts = {
        1: snippet,
        2: f"<{snippet}>",
        3: f"({snippet[:99]})",
        4: "z" * 101,
        5: snippet[:50],
        6: snippet[50:],
    }
    result = run_remove_repeats(
        documents(spark, list(texts.items())), 100, by_words=False
    )
    assert result[2] == (102, 100, [(1, 101)], b"<>")
    assert result[4] == (101, 100, [(1, 101)], b"z")
    assert [result[doc_id][1] for doc_id in (1, 3, 5, 6)] == [0, 0, 0, 0]


@pytest.mark.parametrize(
    "window, by_words", [(50, True), (3, True), (100, False), (61, False), (6, False)]
)
def test_results_are_independent_of_partitioning(spark, monkeypatch, window, by_words):
    small_limits = {
        "SLICE_BYTES": 3000,
        "REGION_SUFFIXES": 333,
        "CROWDED_GROUP": 256,
        "RANKS_PER_GROUP": 64,
    }
    for name, value in (
        small_limits | {"SMALL_SUBTREE": 4, "BROADCAST_ROW_LIMIT": 0}
    ).items():
        monkeypatch.setattr(repeats, name, value)
    texts = make_overlapping_texts(window)
    docs = documents(spark, list(texts.items()))
    assert run_remove_repeats(docs, window, by_words) == reference_remove_repeats(
        texts, window, by_words
    )


@pytest.mark.parametrize("window, by_words", [(50, True), (100, False)])
def test_handles_edge_cases_and_empty_input(awkward_docs, no_docs, window, by_words):
    texts = {doc_id: text for doc_id, text, _ in EDGE_CASE_ROWS}
    null_id_result = reference_remove_repeats({None: texts.pop(None)}, window, by_words)
    assert (
        run_remove_repeats(awkward_docs, window, by_words)
        == reference_remove_repeats(texts, window, by_words) | null_id_result
    )
    assert run_remove_repeats(no_docs, window, by_words) == {}


@pytest.mark.parametrize("window, by_words", [(50, True), (100, False)])
def test_duplicate_id_keeps_text_with_lowest_hash(spark, window, by_words):
    candidates = [generate_text(1, 200), generate_text(2, 60), generate_text(3, 10)]
    others = {
        0: generate_text(2, 60),
        2: generate_text(1, 200),
        3: "x " + generate_text(1, 90),
    }
    selected = min(
        candidates,
        key=lambda text: int.from_bytes(
            xxhash.xxh64_digest(text.encode(), 42), signed=True
        ),
    )
    docs = documents(spark, [*others.items(), *((1, text) for text in candidates)])
    assert run_remove_repeats(docs, window, by_words) == reference_remove_repeats(
        others | {1: selected}, window, by_words
    )


def test_passage_report_on_sample_data(spark, medium_dir, sample_texts):
    expected = reference_remove_repeats(sample_texts, 50, by_words=True)
    assert sorted(repeats.repeated_passage_report(spark, medium_dir).collect()) == [
        (doc_id, size, removed, sha256(remaining.encode()).hexdigest())
        for doc_id, (size, removed, _, remaining) in expected.items()
    ]


def test_bytes_report_on_sample_data(spark, medium_dir, sample_texts):
    expected = reference_remove_repeats(sample_texts, 100, by_words=False)
    assert sorted(repeats.repeated_bytes_report(spark, medium_dir).collect()) == [
        (doc_id, size, removed, len(spans), sha256(remaining).hexdigest())
        for doc_id, (size, removed, spans, remaining) in expected.items()
    ]
