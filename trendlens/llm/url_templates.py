"""Per-host trees of URL path templates, with the fraction of bad pages under each template."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from trendlens.functions.arrays import let
from trendlens.operators.joins import join_lookup_table
from trendlens.sources.scratch import materialize

_COUNT_COLUMNS = ("urls", "labelled", "bad")
_HEX_ID = r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])"


@dataclass(frozen=True)
class TreeSettings:
    """Split thresholds, smoothing and maximum depth for the template tree.

    A segment gets its own branch if it occurs in at least ``least_urls`` URLs and its bad-page
    rate differs from its siblings' by more than ``least_z`` standard errors. Other segments and
    their subtrees merge into the wildcard ``*``. Purity is smoothed towards the parent's purity,
    or ``prior`` at the root, with a pseudo-count of ``smoothing``. Segments beyond ``depth``
    collapse into a single ``**`` leaf.
    """

    least_urls: int = 5
    least_z: float = 2.58
    smoothing: float = 8.0
    prior: float = 0.3
    depth: int = 6


@dataclass(frozen=True)
class TemplateTree:
    """A tree stored as one materialized node table per level, never collected to one machine."""

    levels: list[DataFrame]
    settings: TreeSettings

    @classmethod
    def fit(
        cls, urls: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> TemplateTree:
        """Fit the trees on all rows of ``host``, ``path`` and ``is_bad`` (null if unlabelled)."""
        path_counts = materialize(
            urls.groupBy(
                "host",
                _split_path_segments(col("path"), settings.depth).alias("segments"),
            ).agg(
                count("*").alias("urls"),
                count("is_bad").alias("labelled"),
                count_if("is_bad").alias("bad"),
            )
        )
        paths = path_counts.withColumn("template", lit("/"))
        levels = [
            _aggregate_nodes(
                paths.withColumn("parent_purity", lit(settings.prior)), settings
            )
        ]
        for depth in range(path_counts.agg(F.max(size("segments"))).first()[0] or 0):
            if depth:
                paths = _extend_templates(paths, levels[-1], depth - 1)
            paths = paths.filter(size("segments") > depth)
            levels.append(_build_child_nodes(paths, levels[-1], depth, settings))
        return cls(levels, settings)

    def templates(self) -> DataFrame:
        """Return all nodes: ``host``, ``template``, ``urls``, ``labelled``, ``bad``, ``purity``."""
        return reduce(lambda acc, level: acc.union(level), self.levels)

    def score(self, urls: DataFrame, spread_by: str) -> DataFrame:
        """Add the deepest ``template`` matching each ``host`` and ``path``, and its ``purity``.

        Both are null for an unknown host. ``spread_by`` should be a high-cardinality column.
        """
        segmented_urls = urls.withColumn(
            "segments", _split_path_segments(col("path"), self.settings.depth)
        )
        paths = segmented_urls.select("host", "segments").distinct()
        paths = paths.withColumns({"template": lit("/"), "deepest": lit(None)})
        for depth, nodes in enumerate(self.levels):
            if depth:
                paths = _extend_templates(paths, nodes, depth - 1)
            node_lookup = nodes.select(
                "host", "template", struct("template", "purity").alias("node")
            )
            paths = join_lookup_table(
                paths, node_lookup, ["host", "template"], spread_by=["segments"]
            )
            paths = paths.withColumn("deepest", coalesce("node", "deepest")).drop(
                "node"
            )
        scores = materialize(paths.select("host", "segments", "deepest.*"))
        return join_lookup_table(
            segmented_urls, scores, ["host", "segments"], [spread_by]
        ).drop("segments")


def _split_path_segments(path: Column, max_depth: int) -> Column:
    """Split a path into segments, masking IDs and numbers. Directories keep a trailing slash."""
    masked = regexp_replace(regexp_replace(path, _HEX_ID, "{id}"), "[0-9]+", "{n}")
    parts = regexp_extract_all(btrim(masked, lit("/")), lit("[^/]+/?"), 0)
    return let(
        parts,
        lambda segments: when(size(segments) == 0, array(lit("{home}")))
        .when(
            size(segments) > max_depth,
            array_append(F.slice(segments, 1, max_depth), "**"),
        )
        .otherwise(segments),
    )


def _to_wildcard(segment: Column) -> Column:
    return when(segment.endswith("/"), "*/").when(segment.isNotNull(), "*")


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _aggregate_nodes(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    bad_pseudo_count = settings.smoothing * F.max("parent_purity")
    purity = (F.sum("bad") + bad_pseudo_count) / (
        F.sum("labelled") + settings.smoothing
    )
    return materialize(
        branches.groupBy("host", "template").agg(*_sum_counts(), purity.alias("purity"))
    )


def _build_child_nodes(
    paths: DataFrame, parents: DataFrame, depth: int, settings: TreeSettings
) -> DataFrame:
    """Z-test each branch against its siblings, merging non-significant ones into a wildcard."""
    segment = col("segment")
    branches = paths.groupBy(
        "host", "template", col("segments")[depth].alias("segment")
    )
    parent_stats = parents.withColumnsRenamed(
        {name: f"parent_{name}" for name in (*_COUNT_COLUMNS, "purity")}
    )
    branch_stats = join_lookup_table(
        branches.agg(*_sum_counts()), parent_stats, ["host", "template"], ["segment"]
    )

    n_branch = col("labelled").cast("double")
    n_parent = col("parent_labelled").cast("double")
    bad_rate = try_divide("parent_bad", n_parent)
    variance = (
        bad_rate * (1 - bad_rate) * n_branch * try_divide(n_parent - n_branch, n_parent)
    )
    is_significant = F.abs(col("bad") - n_branch * bad_rate) > settings.least_z * sqrt(
        variance
    )
    is_only_child = col("urls") == col("parent_urls")
    keep_branch = (col("urls") >= settings.least_urls) & (
        is_only_child | (n_branch < n_parent) & is_significant
    )
    child_template = concat(
        "template", when(keep_branch, segment).otherwise(_to_wildcard(segment))
    )
    return _aggregate_nodes(
        branch_stats.withColumn("template", child_template), settings
    )


def _extend_templates(paths: DataFrame, nodes: DataFrame, depth: int) -> DataFrame:
    """Append the next segment to each template, or a wildcard if no node matches it."""
    segment = get("segments", depth)
    known_branches = nodes.select(
        "host", col("template").alias("branch"), lit(True).alias("is_known")
    )
    paths = paths.withColumn("branch", concat_ws("", "template", segment))
    wildcard_template = concat_ws("", "template", _to_wildcard(segment))
    return (
        join_lookup_table(
            paths, known_branches, ["host", "branch"], spread_by=["segments"]
        )
        .withColumn(
            "template",
            when(col("is_known"), col("branch")).otherwise(wildcard_template),
        )
        .drop("branch", "is_known")
    )
