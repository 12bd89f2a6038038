"""Corpus table schemas and shared preprocessing helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from trendlens.operators.joins import is_within_size_limit

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_REPARTITION_BYTES_PER_CORE = 8 * 1024 * 1024


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which must have the columns named in ``SCHEMAS``."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files across all cores; the scan splits larger ones."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < n_cores and is_within_size_limit(
        df, n_cores * _REPARTITION_BYTES_PER_CORE
    ):
        return df.repartition(n_cores)
    return df


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last.

    All rows with a null id are kept. Text is shuffled only if a scan of the ids finds duplicates.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    deduplicated = docs_with_id.groupBy("doc_id").agg(max_text_row).select("row.*")
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
