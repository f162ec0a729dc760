"""An exact Jaccard self-join on word shingles by vertical partitioning (Rong et al., 2017).

The global shingle order is split into *fragments* of roughly equal weight, which divides every
document into segments. A pair's overlap is counted separately in each fragment, and the partial
counts are summed per pair. No row ever holds two full documents.

Candidate pairs are pruned by filters that produce no false negatives:

- Deduplication: identical sets are represented once, by their smallest id.
- Prefix and positional filters: matching sets share a shingle in their *prefixes* (their rarest
  shingles), and both have enough shingles left after the first shared one (Xiao et al., 2008).
- Sketch filter: the Hamming distance of two sketches is at most the size of the sets' symmetric difference.

A large cluster of near duplicates would still generate a quadratic number of pairs. To compute
connected components, documents are therefore first compared with one leader per prefix shingle,
which connects such a cluster at linear cost. After that, only cross-component pairs are verified.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wardline.llm.components import label_components
from wardline.llm.shingles import (
    RANK_BYTES,
    SKETCH_WORDS,
    build_ranked_sets,
    summarize_sets,
)
from wardline.llm.texts import select_id_and_text, spread, text_or_empty
from wardline.operators.joins import skew_join
from wardline.operators.sizes import get_shuffle_partitions
from wardline.storage import materialize, materialize_with_aggregate

# Documents that share a shingle are compared in tiles of about this many documents per side.
TILE_SIDE = 512


class JaccardJoin:
    """An index of document shingle sets for finding pairs with a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by hash.
    A text with fewer than ``width`` words is a single shingle. Null and blank texts never match.
    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    lexicographically smallest text. Empty input produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        fragments: int = 8,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        texts = spread(
            select_id_and_text(
                _deduplicate_by_id(documents.filter(isnotnull("doc_id")))
            )
        )
        self._sets, total_size = materialize_with_aggregate(
            summarize_sets(texts, width), F.sum("size")
        )
        distinct_sets = (
            self._sets.filter("size > 0")
            .groupBy("fingerprint", "size")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        self._classes = materialize(distinct_sets)

        # A set with too many unshared shingles cannot meet the threshold with any other set.
        candidate_sets = build_ranked_sets(
            texts, width, total_size or 0, self._classes, min_shared=self.threshold
        )
        sampled_rank = get("ranks", pmod(F.hash("doc_id"), size("ranks")))
        quantiles = percentile_approx(
            sampled_rank, [i / fragments for i in range(fragments)]
        )
        self._ranked, pivots = materialize_with_aggregate(candidate_sets, quantiles)
        self._pivots = sorted(set((pivots or [])[1:]))

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
        initial_labels = label_components(self._verify(self._leader_pairs()))
        cross_edges = self._verify(self._pairs_between(initial_labels)).select(
            "source", "target"
        )
        labels = label_components(
            cross_edges.unionByName(initial_labels.toDF("source", "target"))
        )
        labelled_sets = self._classes.join(labels, "doc_id", "left")
        return self._per_document(
            labelled_sets, coalesce("component", "doc_id"), "component_id"
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives (``source`` < ``target``) with their ``overlap`` and ``union``.

        Unlike ``components``, the output grows quadratically with the size of a near-duplicate cluster.
        """
        return self._verify(
            self._pairs_between(
                self._ranked.select("doc_id", col("doc_id").alias("component"))
            )
        )

    def representatives(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``representative`` (smallest id with the same set)."""
        return self._per_document(self._classes, col("doc_id"), "representative")

    def _per_document(
        self, distinct_sets: DataFrame, value: Column, name: str
    ) -> DataFrame:
        joined = skew_join(
            self._sets,
            distinct_sets.select("fingerprint", value.alias(name)),
            "fingerprint",
            "left",
        )
        return joined.select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce(name, "doc_id").alias(name),
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Sum each candidate pair's overlap across fragments and keep the pairs that meet the threshold."""
        ordered = candidates.select(
            least("one", "other").alias("source"),
            greatest("one", "other").alias("target"),
        )
        pairs = materialize(ordered.distinct())
        sources = self._segments().toDF(
            "source", "source_size", "fragment", "source_segment"
        )
        targets = self._segments().toDF(
            "target", "target_size", "fragment", "target_segment"
        )
        aligned = skew_join(
            skew_join(pairs, sources, "source"),
            targets,
            ["target", "fragment"],
            sample_from=pairs,
        )
        overlap = F.sum(size(array_intersect("source_segment", "target_segment")))
        union = F.max(col("source_size") + col("target_size")) - overlap
        pair_counts = aligned.groupBy("source", "target").agg(
            overlap.alias("overlap"), union.alias("union")
        )
        return pair_counts.filter(self._reaches(col("overlap"), col("union")))

    def _segments(self) -> DataFrame:
        """Split each document's ranks into one row per non-empty fragment."""

        def filter_ranks(low: int, high: int) -> Column:
            return F.filter("ranks", lambda rank: (rank >= low) & (rank < high))

        bounds = [0, *self._pivots, 1 << 8 * RANK_BYTES]
        segments = posexplode(array(*map(filter_ranks, bounds, bounds[1:]))).alias(
            "fragment", "segment"
        )
        return self._ranked.select("doc_id", "size", segments).filter(
            size("segment") > 0
        )

    def _heads(self) -> DataFrame:
        """Return the ``prefix`` of each document's ranks. Unshared shingles are rarest and implicitly precede it."""
        min_overlap = ceil(
            col("size") * self.threshold.numerator / self.threshold.denominator
        )
        prefix = F.slice("ranks", 1, (size("ranks") - min_overlap + 1).cast("int"))
        return self._ranked.select(
            "doc_id", "size", size("ranks").alias("shared"), prefix.alias("prefix")
        )

    def _leader_pairs(self) -> DataFrame:
        """Pair each document with the leader of each of its prefix shingles.

        For even ranks, the leader is the most typical document: the one with the smallest fraction of rarer
        shingles. For odd ranks it is chosen by hash, so a single outlier cannot keep a cluster disconnected.
        """
        postings = _build_prefix_postings(self._heads())
        score = when(col("rank") % 2 == 0, col("rest") / col("size")).otherwise(
            F.hash("rank", "doc_id")
        )
        leaders = postings.groupBy("rank").agg(
            max_by("doc_id", score).alias("other"), count("*").alias("holders")
        )
        with_leaders = skew_join(postings, leaders.filter("holders > 1"), "rank")
        return with_leaders.select(col("doc_id").alias("one"), "other").filter(
            "one != other"
        )

    def _pairs_between(self, labels: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs that pass the filters.

        For each shingle, every such pair has at least one member outside that shingle's largest component.
        """
        labelled = self._heads().join(labels, "doc_id", "left")
        postings = _build_prefix_postings(
            labelled.withColumn("component", coalesce("component", "doc_id"))
        )
        per_rank = postings.groupBy("rank", "component").count().groupBy("rank")
        rank_stats = per_rank.agg(
            F.max(struct("count", "component")).alias("largest"),
            F.sum("count").alias("all"),
        )
        rank_stats = materialize(
            rank_stats.withColumn("outside", col("all") - col("largest.count")).filter(
                "outside > 0"
            )
        )
        sketches = self._ranked.select("doc_id", "sketch")
        candidate_postings = materialize(
            skew_join(postings, rank_stats, "rank").join(sketches, "doc_id")
        )

        outside_largest = candidate_postings.filter("component != largest.component")
        left_tiles = _replicate_to_tiles(
            outside_largest, "one", dealt_by="outside", copied_by="all"
        )
        right_tiles = _replicate_to_tiles(
            candidate_postings, "other", dealt_by="all", copied_by="outside"
        )
        left, right = col("one"), col("other")
        size_sum = left["size"] + right["size"]
        bit_diffs = (
            bit_count(left["sketch"][i].bitwiseXOR(right["sketch"][i]))
            for i in range(SKETCH_WORDS)
        )
        position_bound = least(left["rest"], right["rest"])
        sketch_bound = (size_sum - reduce(add, bit_diffs)) / 2
        filters = [
            self._reaches(overlap, size_sum - overlap)
            for overlap in (position_bound, sketch_bound)
        ]
        tiles = left_tiles.join(right_tiles, ["rank", "tile_outside", "tile_all"])
        pairs = tiles.filter(
            (left["component"] != right["component"]) & filters[0] & filters[1]
        )
        return pairs.select(left["doc_id"].alias("one"), right["doc_id"].alias("other"))

    def _reaches(self, overlap: Column, union: Column) -> Column:
        return (
            overlap.cast("long") * self.threshold.denominator
            >= union.cast("long") * self.threshold.numerator
        )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Rows with no words or a null id never match and are kept. Rows that share an id are
    deduplicated first, keeping the lexicographically smallest text.
    """
    documents = _deduplicate_by_id(documents)
    components = JaccardJoin(documents, threshold, width).components()
    duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "anti"
    )


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate rows by non-null id. Ids are checked first to avoid shuffling text when they are already unique."""
    with_id = documents.filter(isnotnull("doc_id"))
    if with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return documents
    deduplicated = with_id.groupBy("doc_id").agg(
        min_by(struct("*"), text_or_empty()).alias("row")
    )
    return deduplicated.select("row.*").union(documents.filter(isnull("doc_id")))


def _build_prefix_postings(prefixes: DataFrame) -> DataFrame:
    """Explode each prefix into one row per ``rank``, with ``rest`` counting the shingles from that rank onward."""
    exploded = prefixes.select("*", posexplode("prefix").alias("place", "rank"))
    return exploded.withColumn("rest", col("shared") - col("place")).drop(
        "prefix", "shared", "place"
    )


def _replicate_to_tiles(
    postings: DataFrame, side: str, dealt_by: str, copied_by: str
) -> DataFrame:
    """Build one side of the tiled join: hash each document to a tile row and replicate it across all columns."""

    def count_tiles(count_column: str) -> Column:
        return ceil(col(count_column) / TILE_SIDE)

    tiled = postings.select(
        "rank",
        pmod(xxhash64("doc_id"), count_tiles(dealt_by)).alias(f"tile_{dealt_by}"),
        explode(sequence(lit(0), count_tiles(copied_by) - 1)).alias(
            f"tile_{copied_by}"
        ),
        struct("doc_id", "component", "size", "rest", "sketch").alias(side),
    )
    # Tiles are compute-heavy for their size, so set the partition count to stop AQE from coalescing them.
    return tiled.repartition(
        get_shuffle_partitions(postings), "rank", "tile_outside", "tile_all"
    )
