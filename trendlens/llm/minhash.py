"""Near-duplicate clustering using MinHash LSH buckets and star-shaped candidate edges.

Documents with identical shingle sets collapse into one node. Each node in a bucket is first
compared only with the bucket's hub, so a bucket of n nodes costs n - 1 comparisons. Two members
can be similar even if neither is similar to the hub. So if a bucket still spans multiple
components, the members outside its largest component become hubs in later rounds, until all
buckets are resolved. Candidates are verified on full shingle sets, in tiles of bounded size that
emit only the edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from trendlens.llm.batches import add_columns, batch_by_size, text_bytes
from trendlens.llm.corpus import deduplicate_by_id
from trendlens.llm.shingles import Similarity
from trendlens.operators.graph import connected_components
from trendlens.operators.joins import broadcast_if_small, join_lookup_table, salted_join
from trendlens.sources.scratch import materialize

# Node weight is shingle count plus a constant, which bounds both shingles and nodes per block.
BLOCK_WEIGHT = 1 << 19
_NODE_WEIGHT = 512
_FINEST_SPLIT = 16
_LINKS_PER_TASK = 1_000_000
_HUB_GROWTH = 8


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle size
    forms a single shingle. ``component_id`` is the smallest id in the connected component, and
    ``kept`` is true for the document with that id.

    Texts are never truncated. Text that is null or has no words matches nothing. Rows are
    deduplicated by ``doc_id``, keeping the text that sorts last. Rows with a null id match nothing
    and are kept. Other columns are ignored. Empty input returns no rows.
    """
    return _assign_components(
        deduplicate_by_id(docs.select("doc_id", "text")), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicates = materialize(
        _assign_components(docs, similarity).filter(~col("kept")).select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _assign_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long").alias("node"), text_bytes().alias("text")
    )
    sketches = materialize(_compute_sketches(texts, similarity))
    nodes = materialize(
        sketches.filter((col("n_shingles") > 0) & col("node").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            (first("n_shingles") + _NODE_WEIGHT).alias("weight"),
            first("buckets").alias("buckets"),
        )
    )
    components = _find_components(_bucket_members(nodes), texts, similarity)
    digest_components = materialize(
        nodes.join(broadcast_if_small(components), "node", "left")
        .filter((col("copies") > 1) | col("component").isNotNull())
        .select("digest", coalesce("component", "node").alias("component"))
    )
    component = coalesce("component", "node")
    return join_lookup_table(
        sketches, digest_components, ["digest"], spread_by=["node"], rows_stored=True
    ).select(
        col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> tuple:
        shingle_sets = [similarity.shingles(text) for text in batch.to_pylist()]
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        return (
            [len(shingles) for shingles in shingle_sets],
            digests,
            list(similarity.buckets(shingle_sets)),
        )

    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    return add_columns(texts, col("text"), schema, sketch_batch).drop("text")


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Materialise the members of multi-node buckets, with each bucket's hub and total weight."""
    node_buckets = nodes.select("node", "weight", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(
            F.min("node").alias("hub"),
            F.sum("weight").alias("load"),
            F.count("*").alias("size"),
        )
        .filter(col("size") > 1)
        .drop("size")
    )
    members = join_lookup_table(
        node_buckets, shared_buckets, ["bucket"], spread_by=["node"], rows_stored=True
    )
    return materialize(members.filter(col("hub").isNotNull()))


def _find_components(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    texts = materialize(
        texts.join(broadcast_if_small(members.select("node")), "node", "left_semi")
    )
    components = _components_from_edges(
        _verify_candidates(_build_initial_tiles(members), texts, similarity)
    )
    members = members.filter(col("node") != col("hub"))
    n_hub_blocks = 1
    while True:
        labelled_members = (
            members.select("bucket", "node", "weight")
            .join(broadcast_if_small(components), "node", "left")
            .withColumn("component", coalesce("component", "node"))
        )
        unresolved_buckets = materialize(_find_unresolved_buckets(labelled_members))
        max_unresolved_blocks = unresolved_buckets.agg(F.max("stray_blocks")).first()[0]
        if max_unresolved_blocks is None:
            return components
        node_block = pmod(xxhash64("node", lit(n_hub_blocks)), "stray_blocks")
        is_hub = (col("component") != col("largest")) & (node_block < n_hub_blocks)
        active_members = (
            join_lookup_table(
                labelled_members, unresolved_buckets, ["bucket"], spread_by=["node"]
            )
            .filter(col("largest").isNotNull())
            .withColumn("hub_block", when(is_hub, node_block))
        )
        edges = _verify_candidates(
            _build_next_tiles(active_members, n_hub_blocks), texts, similarity
        )
        if not edges.isEmpty():
            components = _components_from_edges(edges.union(components))
        if max_unresolved_blocks <= n_hub_blocks:
            return components
        members = materialize(
            active_members.filter(~is_hub & (col("stray_blocks") > n_hub_blocks))
        )
        n_hub_blocks *= _HUB_GROWTH


def _find_unresolved_buckets(labelled_members: DataFrame) -> DataFrame:
    """Find the buckets that span multiple components.

    ``stray_blocks`` is the number of blocks needed for the members outside the largest component.
    """
    unresolved_weight = F.sum("weight") - F.max("weight")
    return (
        labelled_members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            max_by("component", "weight").alias("largest"),
            _count_member_blocks(F.sum("weight"), unresolved_weight).alias("blocks"),
            ceil(unresolved_weight / BLOCK_WEIGHT).alias("stray_blocks"),
        )
        .filter(col("stray_blocks") > 0)
    )


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each distinct hub-member pair to a tile, splitting large stars across tiles."""
    edges = members.filter(col("node") != col("hub")).groupBy("hub", "node").max("load")
    n_blocks = _count_member_blocks(col("max(load)"), lit(_NODE_WEIGHT))
    tile = xxhash64("hub", pmod(xxhash64("node"), n_blocks))
    assignments = edges.select(
        tile.alias("tile"), "hub", explode(array("hub", "node")).alias("node")
    )
    return assignments.select(
        "tile", "node", (col("node") == col("hub")).alias("is_hub")
    ).withColumn("component", col("node"))


def _build_next_tiles(active_members: DataFrame, n_hub_blocks: int) -> DataFrame:
    """Build a tile for each pair of new hub block and member block in a bucket."""

    def assign_tile(hub_block: Column, block: Column, is_hub: bool) -> Column:
        tile = xxhash64("bucket", hub_block, block)
        return struct(tile.alias("tile"), lit(is_hub).alias("is_hub"))

    def block_indices(count: Column) -> Column:
        return sequence(lit(0).cast("long"), count - 1)

    member_block = pmod(xxhash64("node"), "blocks")
    hub_block = col("hub_block")
    member_tiles = transform(
        block_indices(least("stray_blocks", lit(n_hub_blocks))),
        lambda n: assign_tile(n, member_block, False),
    )
    hub_tiles = transform(
        block_indices(col("blocks")), lambda n: assign_tile(hub_block, n, True)
    )
    assignments = when(hub_block.isNull(), member_tiles).otherwise(
        concat(member_tiles, hub_tiles)
    )
    return active_members.select("node", "component", inline(assignments))


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare each tile's hubs with all of its members and materialise the resulting edges."""

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        tiles = (tile for _, tile in groupby(rows, itemgetter(0)))
        edges = (edge for tile in tiles for edge in _find_tile_edges(tile, similarity))
        for chunk in batch_by_size(edges, lambda edge: 1, 10_000):
            yield pa.record_batch(list(zip(*chunk)), names=["node", "component"])

    assignments = assignments.groupBy("node", "tile", "component").agg(
        F.max("is_hub").alias("is_hub")
    )
    # Salt the join to avoid skew: a very large star's hub has its text copied to many tiles.
    return materialize(
        salted_join(assignments, texts, ["node"], spread_by=["tile"])
        .select("tile", "is_hub", "component", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", desc("is_hub"))
        .mapInArrow(verify_partition, "node bigint, component bigint")
    )


def _find_tile_edges(
    tile_rows: Iterable[tuple], similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield a tile's edges, keeping its hubs in memory and streaming the other members in blocks.

    Hubs must come first in ``tile_rows``.
    """
    labels = []
    shingle_sets = []
    n_hubs = 0
    weight = 0
    for _, is_hub, component, text in tile_rows:
        if weight >= BLOCK_WEIGHT:
            yield from _spanning_edges(
                similarity.links(shingle_sets, n_hubs), np.array(labels)
            )
            labels = labels[:n_hubs]
            shingle_sets = shingle_sets[:n_hubs]
            weight = 0
        labels.append(component)
        shingle_sets.append(similarity.shingles(text))
        n_hubs += is_hub
        weight += 0 if is_hub else len(shingle_sets[-1]) + _NODE_WEIGHT
    yield from _spanning_edges(similarity.links(shingle_sets, n_hubs), np.array(labels))


def _spanning_edges(
    adjacency: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[int, int]]:
    for hub, row in enumerate(adjacency):
        hub_label = int(labels[hub])
        for other_label in set(labels[row & (labels != hub_label)].tolist()):
            labels[labels == other_label] = hub_label
            yield other_label, hub_label


def _components_from_edges(edges: DataFrame) -> DataFrame:
    """Compute and materialise the connected components of already materialised ``edges``.

    Each task first contracts its local edges into stars.
    """

    def contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_by_size(batches, len, _LINKS_PER_TASK):
            endpoints = np.array(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            nodes, endpoints = np.unique(endpoints, return_inverse=True)
            yield pa.record_batch(
                {"node": nodes, "component": nodes[_find_roots(len(nodes), *endpoints)]}
            )

    n_partitions = edges.count() // _LINKS_PER_TASK + 1
    star_edges = edges.coalesce(n_partitions).mapInArrow(contract_edges, edges.schema)
    return materialize(connected_components(star_edges, "node", "component"))


def _find_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using hooking and pointer jumping."""
    roots = np.arange(count)
    while ((left_roots := roots[left]) != (right_roots := roots[right])).any():
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _count_member_blocks(total_weight: Column, hub_weight: Column) -> Column:
    """Return the number of member blocks, sizing each to roughly match the hub weight.

    Hubs are replicated to every block, so fewer hubs allow more blocks.
    """
    target_weight = greatest(hub_weight, lit(BLOCK_WEIGHT // _FINEST_SPLIT))
    return ceil(total_weight / least(target_weight, lit(BLOCK_WEIGHT)))
