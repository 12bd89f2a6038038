"""SpotSigs fingerprints (Theobald et al., 2008), using only built-in Spark functions.

Stop words are common in prose and rare in menus and advertisements. A spot signature is a stop word
(the anchor) plus the chain of content words that follows it, and a fingerprint is the set of a
text's signatures. Sets are partitioned by size so that similar ones fall in the same or adjacent
partitions, and only those are compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    col,
    desc_nulls_last,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from trendlens.functions.arrays import let
from trendlens.llm.corpus import deduplicate_by_id
from trendlens.operators.joins import join_lookup_table
from trendlens.sources.scratch import materialize

# Articles, prepositions, conjunctions and forms of "to be" in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be by for from had has have in is it of on or that the this to was were with
    als auf das dem den der des die ein eine für im ist mit nicht sich sind und von war zu
    au avec dans de du en est et la le les ne par pas pour que qui sont sur un une
    al con del el es las lo los no para por se son una y
    """.split())

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_EPSILON = 1e-9


class Matches(NamedTuple):
    """Class members (``doc_id``, ``class_id``) and similar classes (``left``, ``right``, ``likeness``)."""

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class SpotSigs:
    """Builds signatures from an anchor and ``chain`` content words after it, ``distance`` apart."""

    anchors: tuple[str, ...] = STOP_WORDS
    chain: int = 2
    distance: int = 1

    def signatures(self, text: Column) -> Column:
        """Return the sorted 64-bit hashes of the distinct signatures of a whole text.

        Words are lowercased runs of letters and digits. Only the last of consecutive anchors is
        used, and the start of the text is also an anchor. If there are no stop words, every word is
        an anchor. If there are no content words, the whole text is hashed as a single signature.
        Null or empty text returns an empty array.
        """

        def hash_chains(words: Column, content_positions: Column) -> Column:
            def hash_chain(position: Column, index: Column) -> Column:
                is_anchored = (index == 0) | (
                    position - get(content_positions, index - 1) > 1
                )
                is_anchored |= F.size(content_positions) == F.size(words)
                next_positions = (
                    get(content_positions, index + n * self.distance)
                    for n in range(1, self.chain)
                )
                chain_words = (
                    get(words, i) for i in (position - 1, position, *next_positions)
                )
                return when(is_anchored, xxhash64(*chain_words))

            hashes = sort_array(
                array_distinct(array_compact(transform(content_positions, hash_chain)))
            )
            return when(F.size(content_positions) > 0, hashes).otherwise(
                array(xxhash64(text))
            )

        def extract_signatures(words: Column) -> Column:
            positions = transform(
                words, lambda word, i: when(~word.isin(*self.anchors), i)
            )
            return let(
                array_compact(positions),
                lambda content_positions: hash_chains(words, content_positions),
            )

        signatures = let(
            regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0), extract_signatures
        )
        return when(text != "", signatures).otherwise(array())

    def fingerprint(
        self, docs: DataFrame, text: str = "text", prefix: str = ""
    ) -> DataFrame:
        """Add ``signatures`` and their digest ``fingerprint`` as columns prefixed with ``prefix``.

        Equal texts get equal fingerprints, and null is treated as empty. All rows are kept,
        including duplicates. Other columns are preserved unless an output column replaces them.
        """
        signatures = col(f"{prefix}signatures")
        digest = sha2(array_join(signatures.cast("array<string>"), ","), 256)
        with_signatures = docs.withColumn(
            f"{prefix}signatures", self.signatures(col(text))
        )
        return with_signatures.withColumn(f"{prefix}fingerprint", digest)

    def match(self, docs: DataFrame, threshold: float = 0.8) -> Matches:
        """Group documents into classes by fingerprint and pair classes with similarity >= ``threshold``.

        A class is identified by its smallest ``doc_id``. Each pair appears once, smaller id first,
        with no false negatives. Rows are deduplicated by ``doc_id``, keeping the maximum text.
        Rows with a null id belong to no class. Other columns are ignored.
        """
        docs = deduplicate_by_id(docs.select("doc_id", "text"))
        fingerprints = materialize(self.fingerprint(docs).drop("text"))
        classes = materialize(
            fingerprints.filter(col("doc_id").isNotNull())
            .groupBy("fingerprint")
            .agg(
                F.min("doc_id").alias("class_id"),
                first("signatures").alias("signatures"),
            )
        )
        members = join_lookup_table(
            fingerprints.drop("signatures"),
            classes.drop("signatures"),
            ["fingerprint"],
            ["doc_id"],
        ).select(
            "doc_id", when(col("doc_id").isNotNull(), col("class_id")).alias("class_id")
        )

        pairs = _candidate_pairs(classes, threshold)
        for side, other_side in (("left", "right"), ("right", "left")):
            signature_sets = classes.select("class_id", "signatures").toDF(
                side, f"{side}_set"
            )
            pairs = join_lookup_table(
                pairs, signature_sets, [side], spread_by=[other_side]
            )
        similarity = jaccard_similarity(
            col("left_set"), col("right_set"), threshold
        ).alias("likeness")
        similar_pairs = pairs.select("left", "right", similarity).filter(
            col("likeness") >= threshold
        )
        return Matches(members, similar_pairs)


def length_partition(size: Column, threshold: float) -> Column:
    """Return the partition index for a set size; each partition spans a factor of ``1 / threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError(f"A threshold must be above 0 and at most 1, not {threshold}")
    return floor(log(greatest(size, lit(1))) / math.log(1 / threshold + _EPSILON))


def jaccard_similarity(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    Returns 0 without comparing elements if the set sizes alone rule out reaching ``threshold``.
    """
    sizes = F.size(left), F.size(right)
    too_far_apart = (
        F.abs(
            length_partition(sizes[0], threshold)
            - length_partition(sizes[1], threshold)
        )
        > 1
    )
    too_short = least(*sizes) < (threshold - _EPSILON) * greatest(*sizes)
    jaccard = let(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
    )
    return (
        when(greatest(*sizes) == 0, 1.0)
        .when(too_far_apart | too_short, 0.0)
        .otherwise(jaccard)
    )


def _candidate_pairs(classes: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs by prefix filtering.

    Each length partition's inverted index is probed with the rarest signatures of the sets in that
    partition and the next. With signatures ordered from rare to frequent, the overlap of two sets
    is bounded by the number remaining in either from their first shared signature onwards, so
    frequent signatures are rarely indexed.
    """
    min_similarity = threshold - _EPSILON
    postings = classes.select(
        "class_id",
        F.size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    shared_counts = materialize(
        postings.groupBy("signature").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("class_id").orderBy(
        desc_nulls_last("count"), "signature"
    )
    prefixes = materialize(
        join_lookup_table(
            postings,
            shared_counts,
            ["signature"],
            spread_by=["class_id"],
            rows_stored=True,
        )
        .withColumn("remaining", row_number().over(frequency_window))
        .filter(
            col("count").isNotNull()
            & (col("remaining") >= min_similarity * col("size"))
        )
        .select(
            "signature",
            length_partition(col("size"), threshold).alias("partition"),
            struct("size", "class_id", "remaining").alias("short"),
        )
    )
    short = col("short")
    long = col("long")
    partition = col("partition")
    index = prefixes.filter(
        short.remaining >= 2 * min_similarity / (1 + min_similarity) * short.size
    )
    probe_partitions = explode(array(partition, partition - 1)).alias("partition")
    probes = prefixes.select("signature", probe_partitions, short.alias("long"))
    min_overlap = min_similarity / (1 + min_similarity) * (short.size + long.size)
    class_ids = short.class_id, long.class_id
    return (
        join_lookup_table(
            probes,
            index,
            ["signature", "partition"],
            spread_by=["long"],
            rows_stored=True,
        )
        .filter(
            (short < long) & (least(short.remaining, long.remaining) >= min_overlap)
        )
        .select(least(*class_ids).alias("left"), greatest(*class_ids).alias("right"))
        .distinct()
    )
