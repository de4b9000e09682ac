import base64
from collections import defaultdict

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import list_data_files


def run_stages(spark, tmp_path, docs, labels) -> dict[str, list]:
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    corpus_pipeline.run_pipeline(spark, str(tmp_path), str(tmp_path / "out"))
    stages = {
        name: spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    }
    assert all(df.dtypes == docs.dtypes for df in list(stages.values())[:-1])
    return {name: df.collect() for name, df in stages.items()}


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The toxic word and the credential are synthetic test data.
    encoded_secret = base64.b64encode(b"password=not-a-real-password").decode()
    texts = {
        doc_id: generate_text(doc_id, 80) + " grobnak" * (doc_id < 40)
        for doc_id in range(160)
    }
    texts |= {
        200: texts[100],
        201: texts[101].upper(),
        202: f"{generate_text(202, 79)} {encoded_secret}",
    }
    docs = documents(
        spark, [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in texts.items()]
    )
    stages = run_stages(
        spark, tmp_path, docs, [(doc_id, int(doc_id < 40)) for doc_id in range(5, 160)]
    )

    assert sorted(row.doc_id for row in stages["toxicity"]) == [
        *range(40, 160),
        200,
        201,
        202,
    ]
    expected = {doc_id: texts[doc_id] for doc_id in range(40, 160)} | {
        202: f"{generate_text(202, 79)} <SECRET>"
    }
    assert sorted(row.doc_id for row in stages["simhash_near_dedup"]) == list(expected)
    assert {row.doc_id: row.text for row in stages["secret_scan"]} == expected
    # The budget equals 181.5 documents: source "a" contributes all 61 of its documents twice, and "b" fills the rest.
    assert sum(row.source == "a" for row in stages["source_mixing"]) == 122
    assert len(stages["source_mixing"]) in (181, 182)
    assert sorted(row.text for row in stages["packing"]) == sorted(
        row.text for row in stages["source_mixing"]
    )


def test_sequences_reconstruct_text_and_rerun_skips_completed_stages(spark, tmp_path):
    code = "\n\tdef f():\n    return 1\r\n\nNext  para \n"
    texts = {
        1: code,
        2: "".join(f"  {generate_text(line, 7)}\n" for line in range(1000)),
    }
    stages = run_stages(spark, tmp_path, documents(spark, list(texts.items())), [])
    reconstructed = defaultdict(str)
    for row in sorted(stages["packing"], key=lambda row: row.first_token):
        assert len(row.text.split()) + row.n_padding == row.padded_length
        reconstructed[row.doc_id, row.copy] += row.text
    assert {(doc_id, text) for (doc_id, _), text in reconstructed.items()} == set(
        texts.items()
    )

    files_before = list_data_files(tmp_path / "out")
    assert corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "out")
    ).count() == len(stages["packing"])
    assert list_data_files(tmp_path / "out") == files_before


@pytest.mark.parametrize(
    "rows, packed", [(EDGE_CASE_ROWS, {4, None, -7, 2**62}), ([], set())]
)
def test_handles_edge_cases_and_empty_input(spark, tmp_path, rows, packed):
    stages = run_stages(spark, tmp_path, documents(spark, rows), [])
    assert {row.doc_id for row in stages["packing"]} == packed
