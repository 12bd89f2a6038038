"""Allow or block URLs using explicit rules, falling back to learned path templates."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from trendlens.llm.url_templates import TemplateTree, TreeSettings

ALLOW, BLOCK = "allow", "block"

# Keywords typical of gambling, adult, pharmacy spam and advertising sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule matching a lowercase host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    is_bad: Column | None = None,
    block_threshold: float = 0.8,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify the ``url`` of every page as allowed or blocked.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased,
    and the path from there to ``?``, ``#`` or the end. The longest matching rule applies, and
    block rules win ties. Unmatched pages are blocked if their template's purity (its smoothed
    fraction of bad pages) is at least ``block_threshold``. Templates are fitted on all pages,
    labelled by the matching rule's verdict if any, and otherwise by the nullable ``is_bad``.

    The output columns are ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and
    ``purity``. Rows are not deduplicated. A null URL or one without ``://`` has an empty host
    and path. Extra input columns are ignored. Empty input produces an empty result.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A verdict is {ALLOW} or {BLOCK}, unlike {sorted(invalid_verdicts)}"
        )
    url = coalesce("url", lit(""))
    host = regexp_extract(url, _HOST_AND_PATH, 1)
    urls = pages.select(
        "page_id",
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        lit(is_bad).cast("boolean").alias("is_bad"),
    ).withColumn("ruling", _match_rule(rules, col("host"), col("path")))

    matched_rule = col("ruling")
    labelled = urls.withColumn(
        "is_bad", coalesce(matched_rule.verdict == BLOCK, "is_bad")
    )
    scored = TemplateTree.fit(labelled, settings).score(
        urls.drop("is_bad"), spread_by="page_id"
    )
    predicted_verdict = when(col("purity") >= block_threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce(matched_rule.verdict, predicted_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "ruling.rule", verdict, "template", "purity"
    )


def looks_like_spam(
    url: Column, html: Column, keywords: Sequence[str] = SPAM_WORDS
) -> Column:
    """Return a weak label: whether the URL or title has a keyword; null if URL or HTML is null."""
    title = regexp_extract(html, r"(?i)<title[^<>]*>([^<]*)", 1)
    keyword_pattern = rf"(?i)(?<!\p{{L}})({'|'.join(keywords)})(?!\p{{L}})"
    return concat(url, lit(" "), title).rlike(keyword_pattern)


def _match_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    def build_match_expr(rule: Rule) -> Column:
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_name = lit(rule.host + rule.path).alias("rule")
        return when(matches, struct(rule_name, lit(rule.verdict).alias("verdict")))

    ranked_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    )
    no_match = lit(None).cast("struct<rule:string,verdict:string>")
    return coalesce(*map(build_match_expr, ranked_rules), no_match)
