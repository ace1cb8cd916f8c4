"""Helpers for reading corpus tables and adding operator results to a DataFrame of documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, struct, transform

from stopwise.functions.names import quote_identifier, unique_column_name
from stopwise.operators.sizing import checkpoint_with_size

# Number of full documents per task for a hot key in a shuffle join.
DOCUMENTS_PER_CHUNK = 20_000

OutputColumnsFn = Callable[[Column], Mapping[str, Column]]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` using the schema stored in its Parquet files."""
    return spark.read.parquet(f"{str(tables_dir).rstrip('/')}/{name}.parquet")


def columns_by_name(df: DataFrame) -> list[Column]:
    """Return name-based references to the columns of ``df``, so they can be selected from a derived DataFrame."""
    return [col(quote_identifier(name)) for name in df.columns]


def with_derived_columns(
    docs: DataFrame, expression: Column, output_fn: OutputColumnsFn
) -> DataFrame:
    """Evaluate ``expression`` once per row and add the columns that ``output_fn`` derives from it."""
    temp_col = unique_column_name("_findings", docs)
    return (
        docs.withColumn(temp_col, expression)
        .withColumns(dict(output_fn(col(temp_col))))
        .drop(temp_col)
    )


def with_lookup_columns(
    docs: DataFrame,
    keys: Mapping[str, Column],
    lookup_df: DataFrame,
    output_fn: OutputColumnsFn,
) -> DataFrame:
    """Left join ``docs`` to ``lookup_df`` and add the columns that ``output_fn`` derives from the matched row.

    ``keys`` maps the join key columns of ``lookup_df``, which must uniquely identify its rows, to expressions on
    ``docs``. ``output_fn`` receives null for unmatched documents. The lookup table is broadcast if its measured size
    is small enough. Otherwise a shuffle join is used and hot keys are salted.
    """
    key_aliases = {key: unique_column_name(f"_{key}", docs) for key in keys}
    match_col = unique_column_name("_found", docs)
    values = struct(*(name for name in lookup_df.columns if name not in keys))
    sized_lookup = checkpoint_with_size(
        lookup_df.select(
            *(col(key).alias(name) for key, name in key_aliases.items()),
            values.alias(match_col),
        )
    )
    keyed_df = docs.withColumns(
        {key_aliases[key]: value for key, value in keys.items()}
    )
    joined_df = sized_lookup.attach_to(
        keyed_df, list(key_aliases.values()), "left", DOCUMENTS_PER_CHUNK
    )
    return joined_df.withColumns(dict(output_fn(col(match_col)))).drop(
        match_col, *key_aliases.values()
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Use this when ``func`` references ``value`` inside a lambda, where Spark would recompute it for every element.
    """
    return transform(array(value), lambda x: func(x))[0]
