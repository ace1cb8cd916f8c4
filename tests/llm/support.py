"""Helpers for building small test corpora. All texts here are synthetic."""

import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, plan_of

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO\tthree\n",
    "ÉTÉ été İ ß \u212a no\u00a0break\u2028line \x1c \x00 😀😀",
    "x" * 70 + " " + "x" * 71 + " " + "x" * 70,
    "a b a b a b a b",
    "#*$%&|<> ### <b>\n\n\nsame\nsame\nsame \n",
]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """
    row found _found _findings key size place lot tie lane number first_slot group_rows _range _piece _origin bucket
    leader draw _source_key _text_key text_key doc_key host_key position line start values of hits count a.b`c
""".split()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: Random, num_words: int) -> list[str]:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wé zu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return create_df(spark, full_rows, DOCUMENT_SCHEMA)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_survive(rows) -> None:
    assert rows and all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", plan_of(df))


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir) / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
