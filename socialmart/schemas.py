"""Declared schemas of the warehouse tables and conformance of incoming rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPES = {"BIGINT": T.LongType(), "STRING": T.StringType(), "TIMESTAMP": T.TimestampType(),
          "BOOLEAN": T.BooleanType()}


def _schema(ddl: str) -> T.StructType:
    """A nullable StructType from ``"name TYPE, ..."`` (no Spark session needed)."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ.upper()], True))
    return T.StructType(fields)


USER_SNAPSHOTS = _schema(
    "as_of TIMESTAMP, id BIGINT, username STRING, display_name STRING, created_at TIMESTAMP"
)
USERS = _schema(
    "id BIGINT, username STRING, display_name STRING, created_at TIMESTAMP"
)
STG_USERS = _schema(
    "user_id BIGINT, username STRING, display_name STRING, created_at TIMESTAMP"
)
DIM_USERS = _schema(
    "id BIGINT, user_id BIGINT, username STRING, display_name STRING, created_at TIMESTAMP, "
    "from_date TIMESTAMP, to_date TIMESTAMP, is_current BOOLEAN"
)
POSTS = _schema(
    "id BIGINT, content STRING, author_id BIGINT, created_at TIMESTAMP"
)
COMMENTS = _schema(
    "id BIGINT, content STRING, author_id BIGINT, post_id BIGINT, created_at TIMESTAMP"
)
LIKES = _schema(
    "id BIGINT, user_id BIGINT, post_id BIGINT, created_at TIMESTAMP"
)
FEED_LIKES = LIKES
APP_EVENTS = _schema(
    "id BIGINT, event_type STRING, user_id BIGINT, target_id BIGINT, metadata STRING, "
    "created_at TIMESTAMP"
)
USER_ENGAGEMENT = _schema(
    "user_id BIGINT, username STRING, display_name STRING, total_posts BIGINT, "
    "total_comments BIGINT, total_likes BIGINT, engagement_score BIGINT, calculated_at TIMESTAMP"
)

# Activity tables in the order the daily load appends them.
FACT_TABLES: dict[str, T.StructType] = {
    "comments": COMMENTS,
    "app_events": APP_EVENTS,
    "likes": LIKES,
    "posts": POSTS,
}

# Every table the warehouse declares, by name.
TABLES: dict[str, T.StructType] = {
    **FACT_TABLES,
    "users_raw": USERS,
    "users": USERS,
    "stg_users": STG_USERS,
    "dim_users": DIM_USERS,
    "user_engagement_metrics": USER_ENGAGEMENT,
}

# Column that names the acting user in each activity table.
ACTOR_COLUMN: dict[str, str] = {
    "posts": "author_id",
    "comments": "author_id",
    "likes": "user_id",
    "app_events": "user_id",
}

# Tracked (compared) columns of the user dimension.
TRACKED = ("username", "display_name")


class SchemaMismatch(ValueError):
    """Raised when rows cannot be landed in a declared schema without loss."""


def _strict_cast(c: Column, src: T.DataType, dst: T.DataType, name: str) -> Column:
    if src == dst:
        return c
    # try_cast yields NULL where the value does not fit; compare with the input to fail loudly
    # instead of silently changing data.
    casted = c.try_cast(dst)
    lost = casted.isNull()
    if not isinstance(src, T.StringType):
        # A cast may also round or cut; a text may state one value in several ways.
        lost = lost | ~casted.try_cast(src).eqNullSafe(c)
    return F.when(c.isNotNull() & lost, F.raise_error(
        F.lit(f"value of column {name} does not fit {dst.simpleString()}"))).otherwise(casted)


def conform(
    df: DataFrame,
    schema: T.StructType,
    renames: Mapping[str, str] | None = None,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Land ``df`` in ``schema``: columns matched by name, declared order and types.

    ``renames`` maps source names to target names first. A target column missing from the
    input takes its default from ``defaults`` when given, else NULL. A value that cannot be
    represented in the declared type raises at run time; nothing is silently changed.
    Columns of the input that the schema does not declare are dropped.
    """
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    defaults = dict(defaults or {})
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(_strict_cast(F.col(f.name), present[f.name], f.dataType, f.name).alias(f.name))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols)
