"""Predefined corpus jobs: each applies one operator to a table directory and returns per-row results.

Large outputs such as token ids and cleaned texts are reported as SHA-256 digests, so that two
runs can be compared cheaply. The operators themselves return the full outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from trendlens.llm.corpus import read_corpus
from trendlens.llm.decontamination import find_contamination
from trendlens.llm.language import LanguageFilters
from trendlens.llm.minhash import find_near_duplicates
from trendlens.llm.pieces import PieceTokenizer
from trendlens.llm.pii import PiiDetector
from trendlens.llm.pii_examples import generate_synthetic_examples
from trendlens.llm.pii_formats import BASE_PATTERNS
from trendlens.llm.quality import QualityModel
from trendlens.llm.shingles import Similarity
from trendlens.llm.suffix_dedup import remove_repeats
from trendlens.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, looks_like_spam

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

JUNK, TOXIC, CLEAN = 0, 1, 2


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and then decode every document with the SentencePiece model."""
    return (
        PieceTokenizer()
        .round_trip(read_corpus(spark, sf_dir, "documents"))
        .select(
            "doc_id",
            _size_as_long("ids").alias("n_tokens"),
            _array_sha256(col("ids")).alias("ids_sha256"),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_corpus(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_long("item_ids").alias("n_items"),
        _array_sha256(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the 100-byte substrings that occur earlier in the corpus."""
    return remove_repeats(read_corpus(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _size_as_long("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each URL by ``URL_RULES``, falling back to its path template's spam statistics."""
    pages = read_corpus(spark, sf_dir, "pages")
    return filter_urls(pages, URL_RULES, looks_like_spam(col("url"), col("html")))


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade documents on the scale junk < toxic < clean, and flag likely clean ones as kept."""
    quality, toxic = col("quality"), col("toxic")
    grade = (
        when(quality == 0, JUNK).when(toxic == 1, TOXIC).when(quality > toxic, CLEAN)
    )
    labels = read_corpus(spark, sf_dir, "labels").select("doc_id", grade.alias("grade"))
    docs = read_corpus(spark, sf_dir, "documents")
    graded_docs = QualityModel.fit(docs, labels).grade(docs, least_grade=CLEAN)
    return graded_docs.select("doc_id", "expected_grade", "tail_probability", "kept")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with a count per base format."""

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    def count_spans(kind: str) -> Column:
        return _size_as_long(
            F.filter(base_spans, lambda span: span.kind == kind)
        ).alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda span: span.is_base)
    detector = PiiDetector.fit(generate_synthetic_examples(spark))
    return detector.detect(read_corpus(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind) for kind, _ in BASE_PATTERNS),
        _array_sha256(format_spans(base_spans)).alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of three-word shingles, keeping one per cluster."""
    docs = read_corpus(spark, sf_dir, "documents")
    return find_near_duplicates(docs, Similarity(shingle_words=3, percent=85))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on three quarters of the documents, then predict every document's language."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus(spark, sf_dir, "documents").withColumn("held_out", is_held_out)
    filters = LanguageFilters.learn(docs.filter(~col("held_out")))
    return filters.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def _size_as_long(values: Column | str) -> Column:
    return size(values).cast("long")


def _array_sha256(values: Column) -> Column:
    return sha2(array_join(values.cast("array<string>"), ","), 256)
