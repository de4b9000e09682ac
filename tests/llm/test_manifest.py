import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from forwardbook.llm.manifest import (
    audit_documents,
    build_manifest,
    manifest_report,
    verify_documents,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's inclusion proof (left and right sibling hashes per level)."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], arity: int = 2) -> dict[int, tuple]:
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [
        sorted((row for row in rows if row[2] == lang), key=lambda row: row[0])
        for lang in langs
    ]
    subtrees = [
        reference_merkle_tree(list(map(plain_leaf, group)), arity) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return {
        row[0]: (position, plain_leaf(row), proof + subroot_proof, subroot, root)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for position, (row, proof) in enumerate(zip(group, proofs))
    }


def make_documents_df(spark, rows):
    extra_columns = [
        *CONFLICTING_COLUMNS,
        "tree",
        "node",
        "leaf",
        "group",
        "id",
        "root",
        "proof",
    ]
    return spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit("extra") for name in extra_columns}
    )


def collect_manifest_entries(manifest) -> dict[int, tuple]:
    return {
        row.doc_id: (
            row.position,
            row.leaf,
            list(map(tuple, row.proof)),
            row.subroot,
            row.root,
        )
        for row in manifest.collect()
    }


@pytest.mark.parametrize("arity", [2, 3])
def test_matches_reference_for_sparse_ids_and_varied_group_sizes(spark, arity):
    rng = random.Random(arity)
    group_sizes = {
        None: 1,
        "": 2,
        "en": 64 * 64 + 1,
        "de": 65,
        "é": 64,
        "😀": 3,
        "ｚ": 129,
    }
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    boundary_ids = [-(2**63), 2**63 - 1, *range(-200, 200)]
    ids = [
        *boundary_ids,
        *(rng.randrange(-(2**63), 2**63) for _ in langs[len(boundary_ids) :]),
    ]
    rng.shuffle(ids)
    texts = [None, "", "-", "Ünï ☃", "1:a"]
    choice = rng.choice
    rows = [
        (n, choice([None, "web"]), lang, choice([None, -1, 7]), choice(texts))
        for n, lang in zip(ids, langs)
    ]
    rows[0] = (*rows[0][:4], generate_text(1, 100_000))
    assert collect_manifest_entries(
        build_manifest(make_documents_df(spark, rows), arity=arity)
    ) == reference_manifest(rows, arity)


def test_matches_reference_when_group_count_exceeds_block_size(spark):
    rows = [(n, "web", f"l{n % 150}", 1, "a") for n in range(200)]
    assert collect_manifest_entries(
        build_manifest(make_documents_df(spark, rows))
    ) == reference_manifest(rows)


def test_handles_single_row_and_empty_input(spark):
    row = (5, None, None, None, None)
    leaf = digest("1:5----")
    assert collect_manifest_entries(
        build_manifest(make_documents_df(spark, [row]))
    ) == {5: (0, leaf, [], leaf, leaf)}
    assert (
        audit_documents(
            make_documents_df(spark, []), make_documents_df(spark, [])
        ).collect()
        == []
    )


def test_only_rows_in_manifest_pass_verification(spark):
    rows = [(n, "web", [None, "en"][n % 2], n, f"text {n}") for n in range(9)]
    conflicts = sorted(
        [(20, "web", "en", 1, "one"), (20, "web", "en", 1, "other")], key=plain_leaf
    )
    manifest = build_manifest(
        make_documents_df(
            spark, [*rows, rows[0], *conflicts, (None, "web", "en", 1, "no id")]
        )
    )
    assert collect_manifest_entries(manifest) == reference_manifest(
        [*rows, conflicts[0]]
    )

    # The tampered rows are synthetic test data.
    tampered = [
        (1, "web", "en", 2, "text 1"),
        (2, "web", "en", 2, "text 2"),
        (99, "web", "en", 1, "new"),
        conflicts[1],
    ]
    rows_to_verify = [
        *rows,
        rows[0],
        conflicts[0],
        *tampered,
        (None, "web", "en", 1, "no id"),
    ]
    results = verify_documents(
        make_documents_df(spark, rows_to_verify), manifest
    ).collect()
    assert sorted(row.doc_id for row in results if row.verified) == [0, *range(9), 20]
    assert {
        row.doc_id: row.folded_root is None for row in results if not row.verified
    } == {
        1: False,
        2: True,
        99: True,
        20: False,
        None: True,
    }


def test_manifest_report_matches_reference_on_sample_data(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "doc_id", "source", "lang", "n_chars", "text"
    )
    assert collect_manifest_entries(
        manifest_report(spark, small_dir)
    ) == reference_manifest(list(map(tuple, docs.collect())))
