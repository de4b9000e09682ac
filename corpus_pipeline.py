"""Pipeline that turns raw documents into padded training batches.

Each stage consumes the previous stage's output. All but the last preserve the input schema, including any extra
columns, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from forwardbook.llm import layout, secret_scan, simhash, toxicity
from forwardbook.sources.store import resolve_hadoop_path, new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on labelled ``docs`` outside the holdout set, and drop documents scoring >= 0.7.

    Training uses at most ``toxicity.ROWS_PER_CLASS`` documents per class. Every document is scored on its full text.
    Null and empty texts are scored like any text with no toxic words. If there are no labels, no rows are dropped.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~toxicity.is_held_out()
    )
    model = toxicity.train_toxicity(docs, labels)
    scored_df = toxicity.score_toxicity(
        docs.select("text", struct("*").alias("document")), model
    )
    return scored_df.filter(col("score") < toxicity.TOXIC_FROM).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each cluster connected by SimHash fingerprints within Hamming distance 3.

    Duplicate rows fall into the same cluster, as do all null and blank texts.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace plaintext and encoded secrets with a placeholder. Keeps all rows; clean or null texts are unchanged."""
    scanned_df = secret_scan.find_secrets(
        docs.select("text", struct("*").alias("document"))
    )
    masked_doc = col("document").withField("text", col("masked_text"))
    if "n_chars" in docs.columns:
        masked_doc = masked_doc.withField(
            "n_chars", length("masked_text").cast(docs.schema["n_chars"].dataType)
        )
    document = when(size("secrets") > 0, masked_doc).otherwise(col("document"))
    return scanned_df.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to 150% of the word count, cycling source weights through 3, 1, 2. Each document appears 0 to 2 times.

    Null is treated as a separate source, duplicate rows count once, and texts with no words are never sampled.
    """
    mix_plan = layout.plan_mix(
        docs, layout.assign_cyclic_weights(docs), size_ratio=1.5, max_epochs=2
    )
    return layout.apply_mix(docs, mix_plan)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per sequence, with its text, padding, batch and slot.

    Concatenating a document's sequences reproduces its text. Each copy of a document is packed independently.
    A null or blank text produces one row with no batch.
    """
    return layout.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the batches.

    Each stage writes Parquet to a subdirectory of ``output_dir`` named after the stage, and the next stage reads it
    from there. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``. Pass the ``output_dir`` of
    an interrupted run to resume it, skipping the completed stages.
    """
    output_dir = output_dir or new_output_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        fs, stage_path = resolve_hadoop_path(spark, f"{output_dir}/{name}")
        if not fs.exists(stage_path.suffix("/_SUCCESS")):
            # An interrupted write leaves a directory with no data files. Never overwrite one that contains data.
            mode = (
                "errorifexists"
                if fs.globStatus(stage_path.suffix("/part-*"))
                else "append"
            )
            stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{name}", mode)
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
