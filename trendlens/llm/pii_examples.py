"""Synthetic labeled sentences for training a PII detector without hand-labeled data.

Each value is generated by filling a template with random characters. It follows a context keyword
for its own kind, an unrelated keyword, or no keyword at all.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    length,
    lit,
    lpad,
    pmod,
    replace,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from trendlens.functions.arrays import let
from trendlens.llm import pii_formats as formats

# Placeholders for random characters. "?" marks a Luhn check digit and "!!" IBAN check digits.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Labeled as PII in any context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~ [at] ~~~~~~ [dot] ~~~",
        "~~~.~~~~(at)~~~~~.~~",
        "~~~~## @ ~~~~~~~.~~~",
    ),
    "ip": ("2###:%%%:%%%%:%:%%%%:%%%%:%%:%%%%", "2###:%%%%::%%%:%%%%"),
    "iban": (
        "DE!!##################",
        "FR!! #### #### #### #### #### ###",
        "NL!!^^^^##########",
    ),
    "phone": ("+# (###) ###-####", "+## ## #### ####"),
    "secret": ("AKIA" + "^" * 16, "ghp_#" + "*" * 35, "sk-#" + "*" * 31),
}
# Labeled as PII unless preceded by a non-PII keyword.
_LIKELY_TEMPLATES = {
    "card": (
        "4##############?",
        "5### #### #### ###?",
        "4###.####.####.###?",
        "37## ###### ####?",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #### ####",
    ),
    "ssn": ("###-##-####",),
}
# Labeled as PII only when preceded by a keyword for the same kind.
_AMBIGUOUS_TEMPLATES = {
    "email": ("~~~~~ at ~~~~~~ dot ~~~", "~~~~ at ~~~~~~~.~~~"),
    "card": ("################", "####-####-####-####", "#############"),
    "phone": ("##########", "### ### ###", "####/######"),
    "ssn": ("#########", "### ## ####"),
    "secret": ("%" * 18, "%" * 32, "%" * 40, "#" + "*" * 23, "~~~~~~##", "****#*****"),
    "birthdate": ("19##-0#-1#", "1#.0#.19##", "#/2#/20##"),
}
# Never labeled as PII; keyed by the kind they resemble.
_HARD_NEGATIVE_TEMPLATES = {
    "ip": ("1#:##:##", "#:##:##"),
    "iban": ("XQ##^^^^^^^^^^^^", "AB## #### ####"),
    "phone": ("##.###.###", "########", "#.##########"),
    "secret": ("~~~~~~", "~~~~~~~~~~", "~" * 18, "//~~~~~.~~~/~~~~/20##"),
}

_PREFIXES = (
    "",
    "We wrote down ",
    "and then the ",
    "Hier ist ",
    "voici le ",
    "555-0199 ",
    "a, ",
)
_SEPARATORS = (" ", ": ", "=", ' = "', " is ", " number ")
_SUFFIXES = ("", ".", ", and so on", " was given", '" und mehr', " 4021 more")
_NEUTRAL_WORDS = ("see", "note", "with", "und", "pour", "it")


def generate_synthetic_examples(spark: SparkSession, num_rows: int = 8000) -> DataFrame:
    """Deterministically generate ``num_rows`` rows of ``text`` and ``spans``."""
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return (
        spark.range(num_rows)
        .withColumns(_sentence_parts())
        .select(
            concat("before", "value", "after").alias("text"),
            when(col("is_personal"), array(span)).otherwise(array()).alias("spans"),
        )
    )


@cache
def _sentence_parts() -> dict[str, Column]:
    tiers = (
        _UNAMBIGUOUS_TEMPLATES,
        _LIKELY_TEMPLATES,
        _AMBIGUOUS_TEMPLATES,
        _HARD_NEGATIVE_TEMPLATES,
    )
    templates = [
        (tier, kind, template)
        for tier, templates_by_kind in enumerate(tiers)
        for kind, kind_templates in templates_by_kind.items()
        for template in kind_templates
    ]
    tier, kind, template = (
        _choose_by_hash(options, lit("form")) for options in zip(*templates)
    )

    context_type = _choose_by_hash(
        ("own", "own", "harmless", "other", "plain", "none"), lit("setting")
    )
    kind_keyword = coalesce(
        *(
            when(kind == name, _choose_by_hash(keywords, lit("cue")))
            for name, keywords in formats.CONTEXT_KEYWORDS.items()
        )
    )
    other_kind_keyword = when(kind == "phone", "card").otherwise("phone")
    keyword = (
        when(context_type == "own", kind_keyword)
        .when(
            context_type == "harmless",
            _choose_by_hash(formats.NON_PII_KEYWORDS, lit("cue")),
        )
        .when(context_type == "other", other_kind_keyword)
        .when(context_type == "plain", _choose_by_hash(_NEUTRAL_WORDS, lit("cue")))
    )
    keyword_prefix = concat(keyword, _choose_by_hash(_SEPARATORS, lit("joiner")))
    is_pii_by_tier = array(
        lit(True), context_type != "harmless", context_type == "own", lit(False)
    )
    return {
        "kind": kind,
        "before": concat_ws(
            "", _choose_by_hash(_PREFIXES, lit("lead")), keyword_prefix
        ),
        "value": let(_fill_template(template), _with_check_digits),
        "after": _choose_by_hash(_SUFFIXES, lit("ending")),
        "is_personal": is_pii_by_tier[tier],
    }


def _choose_by_hash(options: Sequence, salt: Column) -> Column:
    return lit(list(options))[pmod(xxhash64("id", salt), lit(len(options))).cast("int")]


def _fill_template(template: Column) -> Column:
    charsets = create_map(
        *(lit(part) for entry in _PLACEHOLDER_CHARSETS.items() for part in entry)
    )

    def fill_placeholder(char: Column, index: Column) -> Column:
        charset = coalesce(charsets[char], char)
        return substring(charset, pmod(F.hash("id", index), length(charset)) + 1, 1)

    return array_join(transform(split(template, ""), fill_placeholder), "")


def _with_check_digits(value: Column) -> Column:
    zeroed = translate(value, "?!", "00")
    luhn_digit = ((10 - formats.luhn_remainder(zeroed)) % 10).cast("string")
    iban_digits = lpad((98 - formats.iban_remainder(zeroed)).cast("string"), 2, "0")
    return (
        when(value.contains("?"), replace(value, lit("?"), luhn_digit))
        .when(value.contains("!!"), replace(value, lit("!!"), iban_digits))
        .otherwise(value)
    )
