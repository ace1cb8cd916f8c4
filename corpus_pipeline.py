"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stopwise.llm.corpus import read_table
from stopwise.llm.decontamination import drop_contaminated
from stopwise.llm.mixing import cyclic_weights, mix_sources
from stopwise.llm.near_dedup import drop_near_duplicates
from stopwise.llm.quality_classifier import drop_low_quality, fit_quality_model
from stopwise.llm.queries import DEFAULT_NUM_SHARDS, SOURCE_WEIGHTS
from stopwise.llm.sharding import Topology, assign_shards, write_shards
from stopwise.session import build_session
from stopwise.sources.workspace import materialize_as_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents using a classifier co-trained from the labels."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per group of near-duplicates (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a region, rack, shard and slot to each row."""
    return assign_shards(docs, Topology.regular(DEFAULT_NUM_SHARDS))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write its shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.tables), args.output)


if __name__ == "__main__":
    main()
