"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. Every stage except the last preserves the schema of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from trendlens.llm.corpus import read_corpus, repartition_if_small
from trendlens.llm.decontamination import drop_contaminated
from trendlens.llm.language import LanguageFilters
from trendlens.llm.minhash import drop_near_duplicates
from trendlens.llm.pieces import PieceTokenizer
from trendlens.llm.pii import PiiDetector
from trendlens.llm.pii_examples import generate_synthetic_examples
from trendlens.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    A missing ``lang`` is filled with the predicted language. Duplicate rows get the same result.
    If no document has a ``lang``, only null texts and texts without letters are dropped.
    """
    return LanguageFilters.learn(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping each group's smallest id.

    Rows with the same id count as one document. Documents with no words or no id are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``.

    No rows are dropped. Null text stays null and gets a null ``n_chars``.
    """
    redacted = PiiDetector.fit(generate_synthetic_examples(spark)).redact(docs)
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids`` (empty for null) and flag whether it round-trips."""
    return (
        PieceTokenizer()
        .round_trip(docs)
        .select(
            "doc_id",
            "lang",
            "source",
            size("ids").cast("long").alias("n_tokens"),
            "ids",
            (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each in the shared checkpoint directory.

    Empty input produces empty output. Extra columns pass through every stage except the last.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_if_small(docs), sf_dir))
    return docs
