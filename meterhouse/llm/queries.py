"""Queries that run each operator on an input directory with its production settings.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``embeddings``, each a Parquet
file or directory named ``<name>.parquet``. Large outputs, such as texts and token ids, are reported
as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.backoff import backoff_scores
from meterhouse.llm.bpe import WordBpe
from meterhouse.llm.contamination import find_benchmark_matches
from meterhouse.llm.jaccard import cluster_near_duplicates
from meterhouse.llm.language import fit_language_model, identify_language
from meterhouse.llm.neighbours import nearest_neighbours
from meterhouse.llm.pii import BASE_RECOGNIZERS, detect_pii
from meterhouse.llm.quality import ACCEPT_SCORE, fit_quality_model, quality_score
from meterhouse.llm.repeats import remove_repeated_substrings
from meterhouse.llm.token_store import read_token_store, write_token_store
from meterhouse.llm.vocabulary import PACKED_ID_DTYPE
from meterhouse.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four base types."""
    docs_df = read_table(spark, input_dir, "documents")
    pii_df = docs_df.select("doc_id", detect_pii("text").alias("found"))
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(pii_df.found).alias("spans"),
        F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("max_score"),
    )


def repeated_substrings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 50+ byte repeats of earlier documents; report bytes removed and an output digest."""
    return remove_repeated_substrings(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality, with a third of the labels held out from training."""
    docs_df = read_table(spark, input_dir, "documents")
    held_out = _fold(3) == 1
    model = fit_quality_model(
        docs_df, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    scored_df = docs_df.select(
        "doc_id",
        held_out.alias("held_out"),
        quality_score("text", model).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (scored_df.score >= ACCEPT_SCORE).cast("int")
    )


def trigram_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from the whole corpus."""
    return backoff_scores(read_table(spark, input_dir, "documents"))


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, with a fifth of the documents held out from training."""
    docs_df = read_table(spark, input_dir, "documents")
    held_out = _fold(5) == 0
    prediction = identify_language(
        "text", fit_language_model(docs_df.filter(~held_out))
    )
    return docs_df.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("best")
    ).select("doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score")


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    tokenizer = WordBpe(WORD_TOKENIZER, packed=True)
    docs_df = read_table(spark, input_dir, "documents")
    return docs_df.select(
        "doc_id", tokenizer.round_trip("text").alias("tokens")
    ).select(
        "doc_id",
        (F.length("tokens.ids") / PACKED_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def token_store_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all documents to a scratch token store, then read it back and report its contents."""
    store_path = new_scratch_path(spark)
    write_token_store(
        read_table(spark, input_dir, "documents"), store_path, BYTE_TOKENIZER, end_id=0
    )
    tokens_df = read_token_store(spark, store_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors_df = read_table(spark, input_dir, "embeddings")
    return nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % 20 == 0), k=20
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the matched ids and maximum similarity."""
    docs_df, benchmark_df = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_matches(docs_df, benchmark_df).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )


def jaccard_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents into connected components linked by word trigram Jaccard similarity >= 0.9."""
    clusters_df = cluster_near_duplicates(
        read_table(spark, input_dir, "documents"), 3, threshold=0.9
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "component_size")


def _fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Null ids get no fold and are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
