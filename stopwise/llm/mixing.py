"""Mix sources to target weights by hash-based sampling, using only DataFrame functions and no document sort.

Each source's target splits into full epochs and a remainder. The remainder is filled by sampling the documents whose
hash is below a per-source threshold. The threshold is found from a histogram of tokens per hash bucket, refining only
the boundary bucket in which the cumulative token count crosses the remainder.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from stopwise.llm.corpus import columns_by_name, with_lookup_columns
from stopwise.operators.ordering import with_global_index
from stopwise.operators.sizing import checkpoint_with_size
from stopwise.sources.workspace import checkpoint_rows, materialize_as_parquet

MAX_EPOCHS = 3

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
Weighting = Callable[[DataFrame], DataFrame]

_DRAW_BITS = 60
_BUCKET_BITS = 12


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up weights by source name, using ``default`` for unlisted sources."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights must not be negative")
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``cycle`` round-robin to sources in code point order, nulls last."""
    if not cycle or min(cycle) < 0:
        raise ValueError("A cycle needs weights, and none may be negative")
    weight = lit([float(value) for value in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return lambda sources: with_global_index(
        sources, [asc_nulls_last("source")], "place"
    ).rows.withColumn("weight", weight)


def _allocate_source_budgets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the token budget by weight, redistributing the excess of capped sources until none exceeds its cap."""
    token_cap = col("source_size") * max_epochs
    tokens_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = token_cap > col("weight") * tokens_per_weight
        total_tokens, capped_tokens, uncapped_weight, uncapped_count = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_uncapped, 0).otherwise(token_cap)),
            F.sum(when(is_uncapped, col("weight"))),
            count_if(is_uncapped),
        ).first()
        if not uncapped_weight or uncapped_count == prev_uncapped_count:
            return sources.withColumn(
                "target",
                least(token_cap.cast("double"), col("weight") * tokens_per_weight),
            )
        tokens_per_weight = max(
            tokens_per_weight, (share * total_tokens - capped_tokens) / uncapped_weight
        )
        prev_uncapped_count = uncapped_count


def _compute_sampling_thresholds(
    doc_hashes: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find, per ``source_key``, the hash threshold below which the total document size is closest to ``needed``."""
    pending = checkpoint_with_size(remainders).attach_to(
        doc_hashes.where("size > 0"), ["source_key"]
    )
    cumulative_window = Window.partitionBy("source_key").orderBy("bucket")
    thresholds = []
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        pending = pending.withColumn("bucket", shiftright("draw", shift))
        histogram = pending.groupBy("source_key", "needed", "bucket").agg(
            F.sum("size").alias("tokens"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        remaining = col("needed") - (
            F.sum("tokens").over(cumulative_window) - col("tokens")
        )
        boundaries = checkpoint_with_size(
            histogram.withColumn("needed", remaining).where(
                "needed >= 0 AND needed < tokens"
            )
        )
        resolved = boundaries.rows.where("lowest = highest")
        thresholds.append(
            resolved.selectExpr(
                "source_key", "lowest + IF(2 * needed >= tokens, 1, 0) AS threshold"
            )
        )
        unresolved = boundaries.rows.where("lowest < highest").select(
            "source_key", "bucket", "needed"
        )
        if unresolved.isEmpty():
            break
        pending = checkpoint_rows(
            boundaries.like(unresolved).attach_to(
                pending.drop("needed"), ["source_key", "bucket"]
            )
        )
    return reduce(DataFrame.union, thresholds)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document that brings every ``source`` closest to its target size.

    The budget is ``share`` times the total ``size``, which defaults to :func:`word_count`. It is allocated by weight,
    with each source capped at ``max_epochs`` epochs. Adds ``source_size``, ``target`` (per source) and ``copies``.
    A source deviates from its target by at most half the size of one document. Samples are nested: with the same
    ``seed``, a smaller ``share`` never yields more copies of a document than a larger one.

    A null source is treated as a regular source, and a null or negative size counts as 0. A source with no tokens or
    zero weight gets no copies. Rows with the same ``doc_id``, including null, hash to the same value and are sampled
    as one larger document.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "The share must not be negative, and at least one epoch must be allowed"
        )
    size = greatest(word_count() if size is None else size.cast("bigint"), lit(0))
    source = col("source").cast("string")
    source_key = coalesce(concat(lit("="), source), lit(""))
    sample_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _DRAW_BITS)

    doc_hashes = materialize_as_parquet(
        docs.select(
            source,
            source_key.alias("source_key"),
            sample_hash.alias("draw"),
            size.alias("size"),
        )
    )
    sources = doc_hashes.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size")
    )
    targets = _allocate_source_budgets(
        weighting(checkpoint_rows(sources)), share, max_epochs
    )
    targets = targets.withColumn(
        "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders = targets.selectExpr(
        "source_key", "target - epochs * source_size AS needed"
    ).where("needed > 0")
    plan = targets.join(
        _compute_sampling_thresholds(doc_hashes.drop("source"), remainders),
        "source_key",
        "left",
    )

    def build_output_columns(source_plan: Column) -> dict[str, Column]:
        copies = source_plan.epochs + when(
            sample_hash < source_plan.threshold, 1
        ).otherwise(0)
        return {
            "source_size": source_plan.source_size,
            "target": source_plan.target,
            "copies": copies.cast("int"),
        }

    plan = plan.select("source_key", "source_size", "target", "epochs", "threshold")
    return with_lookup_columns(
        docs, {"source_key": source_key}, plan, build_output_columns
    )


def mix_sources(docs: DataFrame, weighting: Weighting, **options) -> DataFrame:
    """Resample by word count, emitting each row unchanged as many times as :func:`plan_mix` plans with ``options``."""
    packed = docs.select(
        "doc_id", "text", "source", struct(*columns_by_name(docs)).alias("row")
    )
    return plan_mix(packed, weighting, **options).select(
        inline(array_repeat("row", col("copies")))
    )
