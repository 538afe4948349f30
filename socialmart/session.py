"""Session-level helpers: one clock per run and the shared folder for written state."""

from __future__ import annotations

import tempfile
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

UTC = timezone.utc


def utc_instant(value: datetime | date | str) -> datetime:
    """Return ``value`` as a timezone-aware UTC ``datetime``.

    Naive datetimes and ISO strings without an offset are read as UTC, so that a run's
    load time means the same instant whatever the session time zone is.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def stamp(value: datetime | date | str) -> str:
    """A sortable, path-safe text form of an instant, e.g. ``20240501T000000Z``."""
    return utc_instant(value).strftime("%Y%m%dT%H%M%S%fZ")


def use_utc(spark: SparkSession) -> None:
    """Run SQL date and time functions in UTC, the time zone of all stored instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


class CheckpointDirMissing(RuntimeError):
    """A cluster session without ``spark.checkpoint.dir``."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables and checkpoints must survive the loss of any executor, so on a cluster
    the setting is required. Only a local-mode session without it (a developer's machine
    or a test) gets a fresh local folder, set as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise CheckpointDirMissing(
                "set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="socialmart-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's stored tables."""
    return f"{checkpoint_root(spark)}/socialmart/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    The table outlives the executors that computed it, and later reads do not repeat the work.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Settings for large inputs. Adaptive execution sizes and coalesces shuffle partitions at
# run time and splits skewed join partitions; larger scan splits mean fewer, fuller tasks;
# RocksDB keeps large streaming deduplication state off the JVM heap.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_scale_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Apply ``SCALE_SETTINGS`` to a session; ``shuffle_partitions`` is the starting
    partition count that adaptive execution coalesces (about total shuffle bytes / 200 MB
    for the largest stage)."""
    for k, v in SCALE_SETTINGS.items():
        spark.conf.set(k, v)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
