"""File formats and the Hadoop file system operations used by the sinks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format and the options needed to round-trip values."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, schema: str, paths: Sequence[str], **options: str
    ) -> DataFrame:
        """Read ``paths`` with an explicit schema. Return an empty DataFrame if there are no paths."""
        if not paths:
            return empty_dataframe(spark, schema)
        return (
            spark.read.format(self.name)
            .schema(schema)
            .options(**self.options, **options)
            .load(list(paths))
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df``. CSV timestamps use ``yyyy-MM-dd HH:mm:ss``, plus any non-zero fraction."""
        if self.name == "csv":
            timestamp_columns = [
                name for name, dtype in df.dtypes if dtype == "timestamp_ntz"
            ]
            df = df.withColumns(
                {name: col(name).cast("string") for name in timestamp_columns}
            )
        return df.write.format(self.name).options(**self.options)


# RFC 4180 quoting that preserves leading and trailing whitespace, backslashes and quoted line breaks.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "multiLine": "true",
}

# Nulls are written as empty fields and empty strings as "". Both are read back as null unless the reader sets this
# option, whose sentinel (two Unicode non-characters) only ever represents null.
KEEP_EMPTY_STRINGS = {"nullValue": "\ufffe\uffff"}

PARQUET = FileFormat("parquet")
CSV_WITH_HEADER = FileFormat("csv", {**_CSV_DIALECT, "header": "true"})
CSV_WITHOUT_HEADER = FileFormat("csv", _CSV_DIALECT)


class Location:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def modified_millis(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def children(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, replace: bool = False) -> None:
        """Write ``text`` to this file. Fail if it already exists, unless ``replace`` is set."""
        stream = self._files.create(self._path, replace)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder. Fail if ``target`` already exists."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self._path} to {target._path}")
