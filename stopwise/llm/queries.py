"""Queries that run each corpus operator with production settings on the full tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from stopwise.llm.corpus import read_table
from stopwise.llm.decontamination import mark_contamination
from stopwise.llm.line_dedup import remove_repeated_lines
from stopwise.llm.lm_scoring import fit_language_model, score_documents
from stopwise.llm.mixing import cyclic_weights, plan_mix, word_count
from stopwise.llm.near_dedup import find_duplicate_groups
from stopwise.llm.quality_classifier import fit_quality_model, score_quality
from stopwise.llm.quality_rules import (
    STATISTIC_COLUMNS,
    remove_boilerplate,
    with_text_statistics,
)
from stopwise.llm.secret_scan import find_secrets
from stopwise.llm.sharding import Topology, assign_shards
from stopwise.llm.vocabulary import build_vocabulary, encode_documents
from stopwise.sources.workspace import materialize_as_parquet

SOURCE_WEIGHTS = (1, 2, 3)
DEFAULT_NUM_SHARDS = 16


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, its matching spans, and a count and digest of the matched items."""
    marked = mark_contamination(
        read_table(spark, tables_dir, "documents"),
        read_table(spark, tables_dir, "benchmark"),
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "hit_spans",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    sizes = materialize_as_parquet(
        read_table(spark, tables_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    planned = plan_mix(sizes, cyclic_weights(SOURCE_WEIGHTS), size=col("size"))
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove three-line windows seen earlier in the corpus, returning each cleaned text and its line counts."""
    cleaned = remove_repeated_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate counts within its source, and ``kept`` flag."""
    checked = remove_boilerplate(
        with_text_statistics(read_table(spark, tables_dir, "documents"))
    )
    kept = expr("NOT base_failed AND NOT depleted AS kept")
    return checked.select(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        kept,
        "boilerplate_lines",
        "boilerplate_chars",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labels and return each document's quality and toxicity probabilities and ``kept`` flag."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    )
    return scored.select(
        "doc_id", "kept", "quality_score", "text_score", "metadata_score", "toxic_score"
    )


def near_duplicates(
    spark: SparkSession, tables_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_duplicate_groups(read_table(spark, tables_dir, "documents"), threshold)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's suspected credentials as kind:start:end, with counts and a digest of pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("novel")).cast("bigint").alias("n_novel"),
    )


def language_model_scores(
    spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's log probability under a language model trained on the corpus with 1/7 held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    vocabulary = build_vocabulary(docs.where(~held_out), tokenizer_file)
    encoded = encode_documents(docs, vocabulary)
    scores = score_documents(
        encoded, fit_language_model(encoded.where(~held_out), vocabulary)
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def shard_layout(
    spark: SparkSession, tables_dir: str, shards: int = DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, and its shard assignment if one more shard were added."""
    text = coalesce("text", lit(""))
    docs = read_table(spark, tables_dir, "documents")
    digests = docs.select(
        "doc_id",
        (octet_length(text) + 1).cast("bigint").alias("size"),
        crc32(text).alias("crc"),
    )
    return assign_shards(digests, Topology.regular(shards), content="crc").select(
        "doc_id",
        "size",
        col("crc").alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        Topology.regular(shards + 1).place(col("doc_id")).shard.alias("grown_shard"),
        "region",
        "rack",
    )
