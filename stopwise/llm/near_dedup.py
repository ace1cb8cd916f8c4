"""Near-duplicate detection using sketches, LSH banding, exact verification and connected components.

Documents with identical shingle sets are deduplicated first. The rest are compared only within shared LSH buckets.
To avoid an all-pairs comparison, each pass compares a bucket's members with a few pivots and then removes the pivots.
A bucket is resolved once its remaining members belong to one component, which takes a single pivot for a large cluster
of near duplicates. Unresolved buckets get more pivots in each pass, until every pair is either linked or ruled out.
"""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from stopwise.llm.corpus import columns_by_name
from stopwise.llm.sketching import (
    PARITY_WORDS,
    PLANE_WORDS,
    Banding,
    choose_banding,
    compute_shingle_sets,
    sketch_texts,
)
from stopwise.llm.words import to_list_array, iter_batch_slices
from stopwise.operators.components import connected_components
from stopwise.operators.sizing import Sized, checkpoint_with_size
from stopwise.sources.workspace import materialize_as_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MAX_MISS = 5e-6
CROWD_DOCUMENTS = 20_000
# Rows per task for a single join key (one bucket's members or one pivot's candidates) in a shuffle join.
PIECE_MEMBERS = 5_000

_PIVOT_GROWTH = 64
_COMPARED = ("n_shingles", "parity", "bits")
_SUMMARY = """struct<n_shingles: bigint, set_high: bigint, set_low: bigint,
                     parity: array<bigint>, buckets: array<bigint>, bits: array<bigint>>"""


def _sketch_column(shingle_words: int, banding: Banding) -> Column:
    @arrow_udf(_SUMMARY)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(texts):
                yield sketch_texts(texts[batch_slice], shingle_words, banding)

    return sketch("text")


def _shingle_set_column(shingle_words: int) -> Column:
    @arrow_udf("array<bigint>")
    def shingle_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(texts):
                yield to_list_array(
                    *compute_shingle_sets(texts[batch_slice], shingle_words)
                )

    return shingle_set("text")


class _DuplicateLinker:
    """Verifies candidate pairs on their full shingle sets and tracks the connected components of confirmed links."""

    def __init__(
        self,
        shingle_sets: DataFrame,
        known_links: DataFrame,
        threshold: Fraction,
        banding: Banding,
    ):
        self._sets = shingle_sets
        self._threshold = threshold
        self._banding = banding
        self._links, self._groups = known_links, None

    def _reaches(self, part: Column, whole: Column) -> Column:
        return part * self._threshold.denominator >= whole * self._threshold.numerator

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Return the (pivot, member) pairs of each bucket that are in different components and could be similar.

        The filters are part of the join, so rejected pairs are never materialized. Set sizes and parity bits give an
        exact lower bound on the symmetric difference, which rejects pairs just below the threshold. For long texts,
        the sketch comparison is more selective.
        """
        pivot_columns = (f"{name} AS pivot_{name}" for name in ("leader", *_COMPARED))
        pivots = members.where("is_pivot").selectExpr(
            "bucket", "doc_id AS pivot", *pivot_columns
        )
        differing_bins = " + ".join(
            f"bit_count((bits[{low}] ^ pivot_bits[{low}]) | (bits[{high}] ^ pivot_bits[{high}]))"
            for low, high in enumerate(range(PLANE_WORDS, 2 * PLANE_WORDS))
        )
        parity_distance = " + ".join(
            f"bit_count(parity[{word}] ^ pivot_parity[{word}])"
            for word in range(PARITY_WORDS)
        )
        min_difference = expr(
            f"greatest({parity_distance}, abs(n_shingles - pivot_n_shingles))"
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            checkpoint_with_size(pivots)
            .attach_to(members, ["bucket"], piece_rows=PIECE_MEMBERS)
            .where("leader != pivot_leader AND (NOT is_pivot OR pivot < doc_id)")
            .where(f"{differing_bins} <= {self._banding.max_differing}")
            .where(
                min_difference * (denominator + numerator)
                <= expr("n_shingles + pivot_n_shingles") * (denominator - numerator)
            )
            .select("pivot", "doc_id")
            .distinct()
        )

    def sweep(self, members: DataFrame) -> None:
        """Compare bucket ``members`` with their pivots and merge the components of similar pairs."""
        pairs = checkpoint_with_size(self._candidates(members))
        if not pairs.count:
            return
        pivot_sets = self._sets.toDF("pivot", "pivot_shingles")
        pivot_sets = pairs.like(pairs.rows.select("pivot").distinct()).attach_to(
            pivot_sets, ["pivot"], "left_semi"
        )
        member_sets = pairs.attach_to(self._sets, ["doc_id"])
        paired_sets = checkpoint_with_size(pivot_sets).attach_to(
            member_sets, ["pivot"], piece_rows=PIECE_MEMBERS
        )
        overlap = size(array_intersect("shingles", "pivot_shingles")).cast("bigint")
        total_size = size("shingles").cast("bigint") + size("pivot_shingles")
        # Jaccard test overlap / (total_size - overlap) >= threshold, rearranged to reference the intersection once.
        numerator, denominator = self._threshold.as_integer_ratio()
        links = checkpoint_with_size(
            paired_sets.where(
                overlap * (numerator + denominator) >= total_size * numerator
            ).select("pivot", "doc_id")
        )
        if links.count:
            self._links, self._groups = self._links.union(links.rows), None

    def with_leaders(self, df: DataFrame) -> DataFrame:
        """Set ``leader`` to the smallest id in the current component of ``doc_id``, or to ``doc_id`` if unlinked."""
        if self._groups is None:
            nodes = connected_components(self._links)
            leaders = checkpoint_with_size(
                nodes.groupBy("component").agg(F.min("node").alias("leader"))
            )
            self._groups = checkpoint_with_size(
                leaders.attach_to(nodes, ["component"]).selectExpr(
                    "node AS doc_id", "leader"
                )
            )
            self._links = self._groups.rows
        labelled = self._groups.attach_to(df.drop("leader"), ["doc_id"], "left")
        return labelled.withColumn("leader", coalesce("leader", "doc_id"))

    def loners(self, crowd: Sized) -> DataFrame:
        """Return the ids in ``crowd`` that have too many unique shingles to be similar to any other document in it.

        Pages that share a long passage can fill a bucket without being duplicates. This prunes them in linear time.
        """
        shingle_sets = crowd.attach_to(self._sets, ["doc_id"], "left_semi")
        doc_shingles = shingle_sets.select(
            "doc_id", explode("shingles").alias("shingle")
        )
        shingle_counts = doc_shingles.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("uses")
        )
        unique_counts = (
            shingle_counts.where("uses = 1")
            .groupBy("doc_id")
            .agg(count("*").alias("own"))
        )
        sizes = shingle_sets.groupBy("doc_id").agg(
            F.sum(size("shingles")).alias("total"), count("*").alias("texts")
        )
        could_link = self._reaches(col("total") - col("own"), col("total")) | (
            col("texts") > 1
        )
        return unique_counts.join(sizes, "doc_id").where(~could_link).select("doc_id")


def _find_candidate_buckets(sketches: DataFrame) -> Sized:
    """Return each document's ``memberships`` in multi-document buckets, with the lowest id as the initial pivot.

    Most buckets hold a single document, so only the bucket and the id are shuffled.
    """
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")
    )
    collisions = checkpoint_with_size(
        id_ranges.where("lowest < highest").drop("highest")
    ).attach_to(entries, ["bucket"])
    membership = expr("struct(bucket, doc_id = lowest AS is_pivot)")
    return checkpoint_with_size(
        collisions.groupBy("doc_id").agg(collect_set(membership).alias("memberships"))
    )


def _find_unresolved_buckets(members: DataFrame) -> Sized:
    """Return multi-component buckets with their size, largest component and number of members outside it."""
    component_sizes = members.groupBy("bucket", "leader").agg(
        count("*").alias("members")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("members").alias("members"),
        max_by("leader", "members").alias("largest"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
    )
    return checkpoint_with_size(buckets.where("outsiders > 0"))


def _link_buckets(
    members: DataFrame, linker: _DuplicateLinker, crowd_documents: int
) -> None:
    """Run comparison passes until all buckets are resolved, starting with the pivots flagged in ``members``."""
    num_pivots = 1
    while True:
        linker.sweep(members)
        members = linker.with_leaders(members.where("NOT is_pivot").drop("is_pivot"))
        buckets = _find_unresolved_buckets(members)
        hot_buckets = buckets.rows.where(col("outsiders") > crowd_documents).select(
            "bucket"
        )
        if buckets.count and not hot_buckets.isEmpty():
            hot_members = buckets.like(hot_buckets).attach_to(
                members, ["bucket"], "left_semi"
            )
            other_members = buckets.like(hot_buckets).attach_to(
                members, ["bucket"], "left_anti"
            )
            pruned_ids = checkpoint_with_size(
                linker.loners(
                    checkpoint_with_size(hot_members.select("doc_id").distinct())
                )
            )
            members = materialize_as_parquet(
                other_members.unionByName(
                    pruned_ids.attach_to(hot_members, ["doc_id"], "left_anti")
                )
            )
            buckets = _find_unresolved_buckets(members)
        if not buckets.count:
            return
        # Pivoting on every member outside the largest component resolves a bucket. If that is too many, sample by hash.
        prev_num_pivots = num_pivots
        num_pivots = num_pivots * _PIVOT_GROWTH
        is_final_pass = (col("members") <= num_pivots) | (
            col("outsiders") <= prev_num_pivots
        )
        is_sampled = (
            pmod(xxhash64("doc_id", lit(num_pivots)), 1 << 30)
            / (1 << 30)
            * col("members")
            < num_pivots
        )
        is_pivot = when(is_final_pass, col("leader") != col("largest")).otherwise(
            is_sampled
        )
        members = materialize_as_parquet(
            buckets.attach_to(members, ["bucket"]).select(
                *members.columns, is_pivot.alias("is_pivot")
            )
        )


def find_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    max_miss: float = MAX_MISS,
    crowd_documents: int = CROWD_DOCUMENTS,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Shingles are distinct n-grams of ``shingle_words`` words, split on ASCII whitespace with A-Z lowercased. A shorter
    text is a single shingle. Two documents are linked if the Jaccard similarity of their full shingle sets is at least
    ``threshold``. Each component is identified by its smallest id, which is the document kept. There are no false
    positives, and the false negative rate for a pair exactly at the threshold is about ``max_miss``.
    ``crowd_documents`` only controls when a large bucket is first pruned with an exact similarity bound.

    Null texts and texts without words are never linked. Rows with the same id count as one document, which is linked
    if any of its texts matches. Rows with a null id are kept, have no component and are never linked.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    banding = choose_banding(threshold, max_miss)
    texts = docs.select("doc_id", "text")
    sketches = materialize_as_parquet(
        texts.select(
            "doc_id", _sketch_column(shingle_words, banding).alias("of")
        ).select("doc_id", "of.*")
    )

    set_key = ["set_high", "set_low"]
    linkable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_groups = linkable.groupBy(*set_key).agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    tagged = checkpoint_with_size(exact_groups.where("copies > 1")).attach_to(
        linkable, set_key, "left"
    )
    originals = tagged.where("original IS NULL OR original = doc_id")
    candidates = _find_candidate_buckets(originals)
    candidate_sketches = candidates.attach_to(
        originals.select("doc_id", *_COMPARED), ["doc_id"]
    ).distinct()
    members = materialize_as_parquet(
        candidate_sketches.selectExpr(
            "doc_id", *_COMPARED, "doc_id AS leader", "inline(memberships)"
        )
    )

    candidate_texts = candidates.like(candidates.rows.select("doc_id")).attach_to(
        texts, ["doc_id"], "left_semi"
    )
    shingle_sets = materialize_as_parquet(
        candidate_texts.distinct().select(
            "doc_id", _shingle_set_column(shingle_words).alias("shingles")
        )
    )
    exact_links = tagged.where("original != doc_id").select("original", "doc_id")
    linker = _DuplicateLinker(
        shingle_sets.where(size("shingles") > 0),
        exact_links,
        Fraction(threshold).limit_denominator(),
        banding,
    )
    _link_buckets(members, linker, crowd_documents)
    return linker.with_leaders(sketches).selectExpr(
        "doc_id", "n_shingles", "leader AS component_id", "doc_id <=> leader AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the documents that :func:`find_duplicate_groups` marks as kept, unchanged.

    Rows that share a kept id are deduplicated to the one with the lowest text hash. Rows with a null id are all kept.
    """
    groups = find_duplicate_groups(docs, threshold, shingle_words).where(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = checkpoint_with_size(
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    unique_docs = duplicate_ids.attach_to(docs, ["doc_id"], "left_anti").select(
        columns_by_name(docs)
    )
    repeated_ids = duplicate_ids.rows.where("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = duplicate_ids.like(repeated_ids).attach_to(
        docs, ["doc_id"], "left_semi"
    )
    deduplicated = repeated_docs.groupBy("doc_id").agg(
        min_by(struct(*columns_by_name(docs)), xxhash64("text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
