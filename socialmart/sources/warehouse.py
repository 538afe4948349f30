"""The warehouse: named tables stored as immutable snapshots under one root.

Layout: ``<root>/<table>/v000001[-label]/part-*.parquet``. A snapshot counts once its
write has finished and its ``_COMMITTED`` marker is written. The marker lists the folders
that hold the table's rows: the snapshot's own one and those of earlier snapshots that
it keeps. The current version of a table is its latest committed snapshot. Consequences:

* Overwriting a table writes a new snapshot and never touches the one being read, so a
  table can be rebuilt from a read of itself, and a failed write leaves the previous
  version readable.
* Appending writes a new folder with the added rows only; earlier rows are never rewritten.
* Readers see a write whole or not at all, appends included.

Tables are Parquet unless another format is named, so that other systems can read them too.

One writer per table is assumed, as in a scheduled daily job.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from socialmart.schemas import TABLES, conform
from socialmart.sources import storage
from socialmart.sources.formats import TableFormat

_SNAPSHOT = re.compile(r"^v(\d{6})(?:-(.*))?$")
_COMMITTED = "_COMMITTED"
_SPLIT = "part_of_table"


class TableNotFound(LookupError):
    """The warehouse holds no committed snapshot of the named table."""


class Warehouse:
    """Named tables under ``root``; ``declared`` gives each table's declared schema and
    ``fmt`` the format of their files."""

    def __init__(self, spark: SparkSession, root: str,
                 declared: dict[str, T.StructType] | None = None,
                 fmt: TableFormat = TableFormat()) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.declared = dict(TABLES if declared is None else declared)

    # -- locations -------------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def snapshots(self, name: str) -> list[tuple[int, str, str]]:
        """Committed snapshots of ``name`` as (number, label, path), oldest first."""
        out = []
        base = self.table_path(name)
        for d in storage.list_dirs(self.spark, base):
            m = _SNAPSHOT.match(d)
            if m and storage.exists(self.spark, f"{base}/{d}/{_COMMITTED}"):
                out.append((int(m.group(1)), m.group(2) or "", f"{base}/{d}"))
        return sorted(out)

    def current(self, name: str) -> tuple[int, str, str] | None:
        """The latest committed snapshot; markers are checked newest first, so a long
        history of daily snapshots costs one listing and usually one lookup."""
        base = self.table_path(name)
        found = sorted(((int(m.group(1)), m.group(2) or "", d)
                        for d in storage.list_dirs(self.spark, base)
                        if (m := _SNAPSHOT.match(d))), reverse=True)
        for num, label, d in found:
            if storage.exists(self.spark, f"{base}/{d}/{_COMMITTED}"):
                return num, label, f"{base}/{d}"
        return None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def _next_path(self, name: str, label: str) -> str:
        nums = [int(m.group(1)) for d in storage.list_dirs(self.spark, self.table_path(name))
                if (m := _SNAPSHOT.match(d))]
        n = max(nums, default=0) + 1
        suffix = f"-{label}" if label else ""
        return f"{self.table_path(name)}/v{n:06d}{suffix}"

    # -- reads -----------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The latest committed snapshot of ``name``, columns in stored order."""
        cur = self.current(name)
        if cur is None:
            raise TableNotFound(name)
        return self._load(name, self.contents(name))

    def _marker(self, name: str) -> dict:
        """What the current snapshot's marker holds: ``schema`` and ``folders``."""
        return json.loads(storage.read_text(self.spark, f"{self.current(name)[2]}/{_COMMITTED}"))

    def _load(self, name: str, folders: list[str]) -> DataFrame:
        schema = T.StructType.fromJson(self._marker(name)["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.fmt.read(self.spark, [f"{self.table_path(name)}/{f}" for f in folders], schema)

    def schema(self, name: str) -> T.StructType:
        return self.read(name).schema

    # -- writes ----------------------------------------------------------------------
    def create(self, name: str, schema: T.StructType | None = None, replace: bool = False) -> str:
        """Create ``name`` empty with its declared schema; an existing table is kept
        unless ``replace`` (then an empty snapshot becomes current)."""
        schema = schema or self.declared[name]
        cur = self.current(name)
        if cur is not None and not replace:
            return cur[2]
        empty = self.spark.createDataFrame([], schema)
        return self._write_snapshot(empty, name, "created")

    def create_tables(self, names: list[str] | None = None, replace: bool = False) -> list[str]:
        """Create every declared table (or ``names``) empty with its declared schema.

        Existing tables, the user history above all, are kept unless ``replace``: running
        the setup again never erases data by accident.
        """
        return [self.create(n, replace=replace) for n in (names or list(self.declared))]

    def register_views(self, names: list[str] | None = None) -> list[str]:
        """Expose the current snapshot of each table as a temporary view of the same name,
        so the tables can be queried with ``spark.sql``."""
        done = []
        for n in names or [n for n in self.declared if self.exists(n)]:
            self.read(n).createOrReplaceTempView(n)
            done.append(n)
        return done

    def _write_snapshot(self, df: DataFrame, name: str, label: str, keep: list[str] | None = None,
                        split: Column | None = None) -> str:
        """Write ``df`` to a folder of its own and make it and the folders in ``keep`` the table.

        With ``split`` rows go to one sub-folder for each of its values, listed apart.
        """
        path = self._next_path(name, label)
        own = [path.rsplit("/", 1)[1]]
        if split is None:
            self.fmt.write(df, path, "errorifexists")
        else:
            self.fmt.write(df.withColumn(_SPLIT, split), path, "errorifexists", _SPLIT)
            own = [f"{own[0]}/{d}" for d in storage.list_dirs(self.spark, path)]
        marker = {"schema": df.schema.jsonValue(), "folders": [*(keep or []), *own]}
        storage.write_text(self.spark, f"{path}/{_COMMITTED}", json.dumps(marker))
        return path

    def append(self, df: DataFrame, name: str, label: str = "") -> str:
        """Add ``df``'s rows to ``name``, keeping every stored row and every duplicate.

        Columns are matched by name to the table's schema (declared order and types); a
        table that does not exist yet is created with its declared schema first. A failed
        append leaves the table as it was.
        """
        if self.current(name) is None:
            return self._write_snapshot(conform(df, self.declared.get(name, df.schema)), name,
                                        label or "created")
        return self._write_snapshot(conform(df, self.schema(name)), name, label, self.contents(name))

    def add_files(self, df: DataFrame, name: str) -> str:
        """Add ``df``'s rows to the current snapshot's own folder, for readers that know only
        its path. They may see a part of the rows while this runs."""
        cur = self.current(name)
        if cur is None:
            return self.append(df, name)
        self.fmt.write(conform(df, self.schema(name)), cur[2], "append")
        return cur[2]

    def write_batch(self, df: DataFrame, name: str, key: str) -> str:
        """Add ``df``'s rows to ``name`` as the rows of one micro-batch or run ``key``.

        They take the place of whatever an earlier attempt of the same batch wrote, so
        replaying a batch after a failure never stores its rows twice.
        """
        if not self.exists(name):
            self.create(name, self.declared.get(name, df.schema))
        keep = [f for f in self.contents(name) if f != self.batch_folder(name, key)]
        return self._write_snapshot(conform(df, self.schema(name)), name, f"batch-{key}", keep)

    def batch_folder(self, name: str, key: str) -> str | None:
        """The folder that holds the rows written by micro-batch or run ``key``, if any."""
        return next((f for f in self.contents(name) if f.partition("-")[2] == f"batch-{key}"), None)

    def read_batch(self, name: str, key: str) -> DataFrame | None:
        """The rows that micro-batch or run ``key`` added to the current snapshot."""
        folder = self.batch_folder(name, key)
        return None if folder is None else self._load(name, [folder])

    def contents(self, name: str) -> list[str]:
        """The folders that hold the table's rows: two equal lists mean that its rows are the same."""
        return [] if self.current(name) is None else self._marker(name)["folders"]

    def folders_of(self, name: str, part: str) -> list[str] | None:
        """The folders of a table written with ``split`` that hold its rows of ``part``; None
        if other rows may lie beside them."""
        folders = self.contents(name)
        if not all(f"/{_SPLIT}=" in f for f in folders):
            return None
        return [f for f in folders if f.endswith(f"={part}")]

    def overwrite(self, df: DataFrame, name: str, label: str = "", split: Column | None = None,
                  keep: list[str] | None = None) -> str:
        """Replace the rows of ``name`` and keep its schema (declared, else stored).

        ``split`` gives the part of the table that each row belongs to, and parts are stored
        apart. Folders of the current snapshot named in ``keep`` stay in the table unread.

        The rows go to a new snapshot; the previous one stays readable until this write
        has committed, and stays on storage afterwards.
        """
        if name in self.declared:
            target = self.declared[name]
        elif self.exists(name):
            target = self.schema(name)
        else:
            target = df.schema
        return self._write_snapshot(conform(df, target), name, label, keep, split)

    def replace(self, df: DataFrame, name: str, label: str = "") -> str:
        """Create or replace ``name`` from a query result, schema taken from the result."""
        return self._write_snapshot(df, name, label)

    # -- run bookkeeping ------------------------------------------------------------
    def _stage_marker(self, run: str, stage: str) -> str:
        return f"{self.root}/_runs/{run}/{stage}.done"

    def stage_done(self, run: str, stage: str) -> bool:
        return storage.exists(self.spark, self._stage_marker(run, stage))

    def mark_done(self, run: str, stage: str, note: str = "") -> None:
        storage.write_text(self.spark, self._stage_marker(run, stage), note)

    def set_value(self, key: str, value: str) -> None:
        """Store a small named value, e.g. a load's high-water mark."""
        storage.write_text(self.spark, f"{self.root}/_values/{key}", value)

    def get_value(self, key: str) -> str | None:
        return storage.read_text(self.spark, f"{self.root}/_values/{key}")
