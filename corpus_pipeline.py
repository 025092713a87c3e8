"""Preprocess raw documents into token ids for training.

The stages filter out low-quality, near-duplicate and benchmark-contaminated documents, redact PII
and tokenize the rest. Each takes the session, the previous stage's output, and the input
directory, which contains ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``.

All stages except the last preserve the input columns. Empty input produces empty output.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.bpe import WordBpe
from meterhouse.llm.contamination import drop_contaminated
from meterhouse.llm.jaccard import drop_near_duplicates
from meterhouse.llm.pii import redact_pii
from meterhouse.llm.quality import ACCEPT_SCORE, fit_quality_model, quality_score
from meterhouse.llm.queries import WORD_TOKENIZER, read_table
from meterhouse.session import build_session
from meterhouse.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality model fit on the labelled documents. Null text is scored as empty."""
    model = fit_quality_model(
        *(read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    )
    return docs.filter(quality_score("text", model) >= ACCEPT_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags, keeping all rows and updating ``n_chars`` where the text changes."""
    redacted = redact_pii("text")
    updates = {"text": redacted}
    if "n_chars" in docs.columns:
        length = F.length(redacted).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(redacted != F.col("text"), length).otherwise(
            F.col("n_chars")
        )
    return docs.withColumns(updates)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and the SHA-256 of the decoded text for each row.

    Null or blank text produces no token ids.
    """
    tokens = WordBpe(WORD_TOKENIZER).round_trip("text")
    return docs.select("doc_id", tokens.alias("tokens")).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        "tokens.ids",
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "inputs", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the Parquet result")
    arguments = parser.parse_args()
    run(build_session(), arguments.inputs).write.parquet(arguments.output)
