"""Helpers for generating synthetic text and small test DataFrames."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "en": "th ing er ly wh ea sh ed ou nd".split(),
    "de": "sch ung keit ei ch pf tz ü ge ver".split(),
    "ru": "ст но ен ов ни ра во ко ли пр".split(),
}
STOP_WORDS = {
    "en": ["the", "of", "and"],
    "de": ["der", "und", "mit"],
    "ru": ["и", "на", "не"],
}

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "spans",
    "result",
    "_result",
    "node",
    "component",
    "count",
    "kept",
    "ids",
    "score",
    "lang_pred",
    "host",
    "path",
    "leaked",
    "doc",
    "signatures",
    "events",
    "grade",
    "start",
    "row",
)


def generate_words(rng: random.Random, num_words: int, lang: str = "en") -> list[str]:
    """Generate synthetic words for a language, about 25% of which are stop words."""
    return [
        (
            rng.choice(STOP_WORDS[lang])
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate synthetic text with ``num_words`` words."""
    return " ".join(generate_words(rng, num_words, lang))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with random tokens."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def table(spark: SparkSession, schema_ddl: str, records) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    rows = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def make_documents_df(spark: SparkSession, records) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples and add the conflicting columns."""
    return add_conflicting_columns(table(spark, "doc_id bigint, text string", records))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
