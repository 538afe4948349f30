"""Tables that others query by name, and outside systems that Spark reaches through connectors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from socialmart.schemas import conform


@dataclass(frozen=True)
class Connector:
    """A data source by the name that Spark knows it by, with its options.

    ``table_option`` is the option that names a table there; for most databases and
    warehouses it is ``dbtable``.
    """

    name: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    table_option: str = "dbtable"

    def write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        """Add ``df``'s rows to a table there, or put them in its place with ``overwrite``."""
        df.write.format(self.name).options(**self.options).option(self.table_option, table).mode(mode).save()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.format(self.name).options(**self.options).option(self.table_option, table).load()


class Catalog:
    """The tables of one namespace of Spark's catalog, created and filled by name.

    ``namespace`` may start with the name of a configured catalog. New tables are kept by
    ``connector``, which has to be one that the catalog accepts.
    """

    def __init__(self, spark: SparkSession, namespace: str, connector: Connector = Connector()) -> None:
        self.spark = spark
        self.namespace = ".".join(_quoted(part) for part in namespace.split("."))
        self.connector = connector

    def create_namespace(self, location: str | None = None) -> None:
        """Create the namespace unless it exists; its tables lie below ``location`` if one is given."""
        where = "" if location is None else " LOCATION '{}'".format(location.replace("\\", "\\\\").replace("'", "\\'"))
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}{where}")

    def name_of(self, table: str) -> str:
        return f"{self.namespace}.{_quoted(table)}"

    def create(self, table: str, schema: T.StructType) -> None:
        """Create ``table`` empty; an existing table stays as it is."""
        if not self.spark.catalog.tableExists(self.name_of(table)):
            self.spark.catalog.createTable(self.name_of(table), source=self.connector.name, schema=schema,
                                           **self.connector.options)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name_of(table))

    def append(self, df: DataFrame, table: str) -> None:
        """Add ``df``'s rows, its columns matched by name to those of the table."""
        self._insert(df, table, False)

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Put ``df``'s rows in the place of the table's; its columns and types stay."""
        self._insert(df, table, True)

    def _insert(self, df: DataFrame, table: str, overwrite: bool) -> None:
        # Spark inserts by position, so the columns are put in the table's order first.
        conform(df, self.read(table).schema).write.insertInto(self.name_of(table), overwrite=overwrite)

    def replace(self, df: DataFrame, table: str) -> None:
        """Create or replace ``table`` from a query result, its columns taken from the result."""
        (df.write.format(self.connector.name).options(**self.connector.options).mode("overwrite")
         .saveAsTable(self.name_of(table)))


def _quoted(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))
