"""File formats of stored tables, set up so that every format gives back the rows it was given."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's own defaults cut times to milliseconds.
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
# Quotes are doubled, blanks stay, and NULL is an empty field while empty text is "".
_CSV = {**_TIMES, "header": "true", "escape": '"', "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_WRITE = {
    "parquet": {},
    "orc": {},
    "json": {**_TIMES, "ignoreNullFields": "false"},
    "csv": {**_CSV, "nullValue": "", "emptyValue": '""', "escapeQuotes": "true"},
}
_READ = {
    "parquet": {},
    "orc": {},
    "json": {**_TIMES, "mode": "FAILFAST"},
    "csv": {**_CSV, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"},
}


@dataclass(frozen=True)
class TableFormat:
    """A format by name with options for its writer and reader; these win over the defaults here."""

    name: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.name not in _WRITE:
            raise ValueError(f"unknown format {self.name!r}; known are {', '.join(_WRITE)}")

    def write(self, df: DataFrame, path: str, mode: str, split: str | None = None) -> None:
        """Write ``df`` below ``path`` with one of Spark's save modes, in a sub-folder for each
        value of the column ``split`` if one is named."""
        if self.name in ("json", "csv"):
            df = df.select(*(_writable(f) for f in df.schema))
        if self.name == "csv" and len(df.columns) == 1:
            # Readers skip the empty line that such a NULL would be.
            (name,) = df.columns
            error = F.raise_error(F.lit(f"a CSV file of {name} alone cannot carry NULL"))
            df = df.select(F.coalesce(F.col(f"`{name}`"), error.cast(df.schema[0].dataType)).alias(name))
        writer = df.write.format(self.name).mode(mode).options(**{**_WRITE[self.name], **self.options})
        (writer.partitionBy(split) if split else writer).save(path)

    def read(self, spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
        """Every row in the files below ``path``; text formats need the rows' ``schema``."""
        reader = spark.read.format(self.name).option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(schema)
        if self.name == "csv":
            # An empty field reads as this value, which no text equals, and so as NULL.
            reader = reader.option("nullValue", f"null-{uuid4()}")
        return reader.options(**{**_READ[self.name], **self.options}).load(path)


def _writable(column: T.StructField):
    """The column, failing on a time whose year does not have four digits."""
    value = F.col(f"`{column.name}`")
    if not isinstance(column.dataType, T.TimestampType):
        return value
    error = F.raise_error(F.lit(f"{column.name} holds a time that text formats cannot carry"))
    return (F.when(value.isNull() | F.year(value).between(1, 9999), value)
            .otherwise(error.cast("timestamp")).alias(column.name))
