"""Where rows come from and go to: source extracts (files or JDBC) and the warehouse."""

from socialmart.sources.catalog import Catalog, Connector
from socialmart.sources.files import Source, read_source_table, source_path
from socialmart.sources.formats import TableFormat
from socialmart.sources.jdbc import Database, RangeSplit, range_predicates, read_jdbc
from socialmart.sources.warehouse import TableNotFound, Warehouse

__all__ = [
    "Catalog",
    "Connector",
    "Database",
    "RangeSplit",
    "Source",
    "TableFormat",
    "TableNotFound",
    "Warehouse",
    "range_predicates",
    "read_jdbc",
    "read_source_table",
    "source_path",
]
