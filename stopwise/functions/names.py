"""Helpers for quoting column names and avoiding name collisions."""

from pyspark.sql import DataFrame


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Append underscores to ``candidate`` until it matches no column in ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
