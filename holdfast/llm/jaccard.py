"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (PPJoin+, Xiao et al. 2008).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Candidate pairs
are pruned by length, positional and suffix filters, and each remaining pair is verified once. When only connected
components are needed, skewed shingles that would generate many pairs per posting are handled by ``crowds`` instead.

Comparison is ASCII case-insensitive. A text with fewer words than the shingle width yields one shingle containing all
its words. A null text or one without words has no shingles and matches nothing. Texts are never truncated, other
columns are ignored, and empty input returns an empty result. See ``deduplicate_by_id`` for how null and duplicate ids
are handled. The similarity threshold is inclusive. Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from holdfast.errors import HoldfastError
from holdfast.llm.components import connected_components
from holdfast.llm.corpus import deduplicate_by_id, null_to_empty, exclude_ids
from holdfast.llm.crowds import link_candidate_groups
from holdfast.llm.scratch import Store, scratch_tables, materialize
from holdfast.llm.shingles import build_shingle_sets

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Skew threshold: above this many pairs per posting, a shingle's documents are compared as a candidate group.
PAIRS_PER_HOLDER = 4


@dataclass(frozen=True)
class _PrefixIndex:
    """A prefix index over the distinct shingle sets in ``sets``.

    ``members`` maps each document to ``id``, the lowest document id with the same shingle set.
    """

    members: DataFrame
    sets: DataFrame
    threshold: Fraction
    store: Store

    @classmethod
    def build(
        cls, docs: DataFrame, width: int, similarity: float, store: Store
    ) -> "_PrefixIndex":
        if width < 1 or not 0 < similarity <= 1:
            raise HoldfastError(
                "shingles need at least one word, and the similarity must be above 0 and at most 1"
            )
        threshold = Fraction(similarity).limit_denominator(1_000_000)
        all_sets = store(
            build_shingle_sets(
                deduplicate_by_id(docs.select("doc_id", null_to_empty("text"))),
                width,
                threshold,
            )
        )
        with_identity = all_sets.filter("identity IS NOT NULL")
        canonical_ids = store(
            with_identity.groupBy("identity").agg(F.min("doc_id").alias("id"))
        )
        duplicates = store(
            with_identity.join(canonical_ids, "identity")
            .filter("doc_id != id")
            .select("doc_id", "id")
        )
        members = all_sets.join(duplicates, "doc_id", "left").select(
            "doc_id", "size", coalesce("id", "doc_id").alias("id")
        )
        sets = all_sets.filter("size(shared) > 0").join(
            duplicates, "doc_id", "left_anti"
        )
        return cls(
            members,
            store(sets.selectExpr("doc_id AS id", "size", "shared", "ranges")),
            threshold,
            store,
        )

    def _reaches(self, overlap: str, total_size: str) -> str:
        """Build a SQL predicate for whether two sets with this overlap and sum of sizes meet the threshold."""
        num, denom = self.threshold.as_integer_ratio()
        return f"({overlap}) * {num + denom}L >= ({total_size}) * {num}L"

    def postings(self) -> DataFrame:
        """Return one posting per shared prefix ``shingle``.

        ``holder`` contains the set's id, its size and the number of shingles remaining from that position.
        """
        num, denom = self.threshold.as_integer_ratio()
        prefix = f"slice(shared, 1, size(shared) - (size * {num} + {denom - 1}) div {denom} + 1)"
        exploded = self.sets.selectExpr(
            "id", "size", "size(shared) AS n_shared", f"{prefix} AS prefix"
        ).selectExpr(
            "id", "size", "n_shared", "posexplode_outer(prefix) AS (at, shingle)"
        )
        return exploded.selectExpr(
            "shingle", "struct(id, size, n_shared - at AS rest) AS holder"
        )

    def candidates(self, posting_pairs: DataFrame) -> DataFrame:
        """Return distinct candidate id pairs (``low``, ``high``) that pass the length and positional filters.

        Each input row pairs a ``holder`` and a ``partner`` posting for the same shingle.
        """
        num, denom = self.threshold.as_integer_ratio()
        length_filter = f"least(holder.size, partner.size) * {denom} >= greatest(holder.size, partner.size) * {num}"
        positional_filter = self._reaches(
            "least(holder.rest, partner.rest)", "holder.size + partner.size"
        )
        pairs = posting_pairs.filter(
            f"holder.id != partner.id AND {length_filter} AND {positional_filter}"
        )
        return pairs.selectExpr(
            "least(holder.id, partner.id) low", "greatest(holder.id, partner.id) high"
        ).distinct()

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their ``similarity``.

        The suffix filter uses the shared shingles, which sort after those unique to a set. Both suffixes are split at
        the same pivots, so the smaller count in each range is an upper bound on the overlap in that range. Full
        shingle sets are only shuffled with pairs that pass this filter.
        """
        low_sets = self.sets.selectExpr(
            "id low", "size low_size", "ranges low_ranges", "shared low_shared"
        )
        high_sets = self.sets.withColumnRenamed("id", "high")
        max_overlap = "aggregate(zip_with(ranges, low_ranges, (a, b) -> least(a, b)), 0L, (total, n) -> total + n)"
        return (
            candidates.join(low_sets.drop("low_shared"), "low")
            .join(high_sets, "high")
            .filter(self._reaches(max_overlap, "size + low_size"))
            .join(low_sets.select("low", "low_shared"), "low")
            .selectExpr(
                "low",
                "high",
                "size + low_size AS sizes",
                "size(array_intersect(shared, low_shared)) overlap",
            )
            .filter(self._reaches("overlap", "sizes"))
            .selectExpr("low", "high", "overlap / (sizes - overlap) AS similarity")
        )

    def components(self) -> DataFrame:
        """Compute connected components without enumerating all pairs within a near-duplicate cluster.

        The first pass compares each posting with one representative per shingle: the set with the fewest rarer
        shingles. This connects a cluster of any size with about one pair per member. The second pass compares
        postings across components to find every edge that could still change the result: pairwise for shingles with
        few pairs, and as candidate groups for skewed shingles.
        """
        partner_expr = expr(
            "min_by(holder, struct(holder.size - holder.rest, holder.id))"
        ).alias("partner")
        representatives = (
            self.postings()
            .groupBy("shingle")
            .agg(partner_expr, count("*").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        postings = self.store(
            self.postings().join(self.store(representatives), "shingle")
        )
        checked_pairs = self.store(self.candidates(postings))
        components = connected_components(
            self.store(self.verified(checked_pairs).select("low", "high")), self.store
        )

        labelled = postings.join(components, expr("holder.id = node"), "left")
        labelled = self.store(
            labelled.selectExpr(
                "shingle", "holder", "coalesce(parent, holder.id) AS component"
            )
        )
        labelled = self.store(
            labelled.join(self.store(self.unsettled(labelled)), "shingle")
        )
        cross_edges = self.pairwise_links(
            labelled.filter("crowd IS NULL"), checked_pairs
        )
        if not (skewed := labelled.filter("crowd IS NOT NULL")).isEmpty():
            members = self.store(
                skewed.select(
                    "crowd", "holder.id", "holder.size", "component"
                ).distinct()
            )
            cross_edges = cross_edges.union(
                link_candidate_groups(members, self.sets, self.threshold, self.store)
            )
        return connected_components(
            components.union(self.store(cross_edges)), self.store
        )

    def unsettled(self, postings: DataFrame) -> DataFrame:
        """Return each ``shingle`` with cross-component pairs, and its candidate group id (``crowd``) if it is skewed.

        The group id is the minimum hash of the document ids, so shingles with similar posting lists usually share it.
        """
        by_component = postings.groupBy("shingle", "component").agg(
            expr("count(*) AS n"),
            expr(f"count_if({self._is_indexed()}) AS n_indexed"),
            expr("min(xxhash64(holder.id)) AS name"),
        )
        n_pairs = "sum(n) * sum(n_indexed) - sum(n * n_indexed)"
        by_shingle = by_component.groupBy("shingle").agg(
            expr(f"{n_pairs} AS pairs"),
            expr(
                f"if({n_pairs} > {PAIRS_PER_HOLDER} * sum(n), min(name), NULL) AS crowd"
            ),
        )
        return by_shingle.filter("pairs > 0").drop("pairs")

    def pairwise_links(
        self, postings: DataFrame, checked_pairs: DataFrame
    ) -> DataFrame:
        """Return verified cross-component edges between sets that share a shingle, skipping ``checked_pairs``."""
        indexed = self.indexed(postings).selectExpr(
            "shingle", "holder AS partner", "component AS other"
        )
        min_sizes = self.store(
            indexed.groupBy("shingle", "other").agg(
                F.min("partner.size").alias("least_size")
            )
        )
        can_match = self._reaches("holder.rest", "holder.size + least_size")
        probes = postings.join(min_sizes, "shingle").filter(
            f"component != other AND {can_match}"
        )
        candidates = self.candidates(
            probes.join(indexed, ["shingle", "other"]).filter(
                "partner.size <= holder.size"
            )
        )
        return self.verified(
            candidates.join(checked_pairs, ["low", "high"], "left_anti")
        ).select("low", "high")

    def _is_indexed(self) -> str:
        return self._reaches("holder.rest", "2 * holder.size")

    def indexed(self, postings: DataFrame) -> DataFrame:
        """Filter postings to the shorter indexing prefix, which is sufficient for the smaller set of a pair."""
        return postings.filter(self._is_indexed())


def jaccard_components(
    docs: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the lowest id in its connected component."""
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        index = _PrefixIndex.build(docs, width, similarity, store)
        labelled = index.members.join(index.components(), expr("id = node"), "left")
        result = labelled.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(parent, id) AS component_id"
        )
        return materialize(result, "components")


def jaccard_links(
    docs: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    The first DataFrame has ``low_id``, ``high_id`` and ``similarity``. The second maps each ``doc_id`` to the
    ``set_id`` that represents it in those pairs. The pair count is quadratic in the size of a near-duplicate cluster,
    so use ``jaccard_components`` if only the clusters are needed.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        index = _PrefixIndex.build(docs, width, similarity, store)
        postings = store(index.postings())
        posting_pairs = postings.join(
            index.indexed(postings).withColumnRenamed("holder", "partner"), "shingle"
        )
        edges = index.verified(
            index.candidates(posting_pairs.filter("partner.size <= holder.size"))
        )
        members = index.members.selectExpr("doc_id", "id AS set_id")
        return materialize(
            edges.toDF("low_id", "high_id", "similarity"), "links"
        ), materialize(members, "set-members")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Keep the document with the lowest id in each connected component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        jaccard_components(docs, width, similarity).filter("doc_id != component_id"),
    )
