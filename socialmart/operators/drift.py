"""Columns whose values are distributed differently than in the load before.

A load is a table's activity of one UTC day. It is summed up once, as shares of its rows at certain values,
and loads are then compared by these summaries alone.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialmart.operators.events import utc_day

#: Numbers are summed up by so many quantiles, which tell the share below any value to half a step.
QUANTILES = 1000
LOAD = ["table_name", "column_name", "day"]

#: How columns are measured: ids by value, texts by length, and categories by their own values.
NUMBERS = {"author_id": "author_id", "user_id": "user_id", "post_id": "post_id", "target_id": "target_id",
           "content": "char_length(content)", "metadata": "char_length(metadata)"}
CATEGORIES = ("event_type",)


def _loads(df: DataFrame) -> DataFrame:
    return df.where(F.col("created_at").isNotNull()).withColumn("day", utc_day(F.col("created_at")))


def _labels(table: str, column: str) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col("day")]


def load_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of every load, and those without a value, per measured column."""
    def counts(name: str, df: DataFrame) -> DataFrame:
        columns = [c for c in df.columns if c in NUMBERS or c in CATEGORIES]
        per_day = _loads(df).groupBy("day").agg(F.count("*").alias("row_count"), *(F.count(c).alias(c) for c in columns))
        cells = [F.struct(F.lit(c).alias("column_name"), (F.col("row_count") - F.col(c)).alias("nulls")) for c in columns]
        return per_day.select(F.lit(name).alias("table_name"), "day", "row_count", F.inline(F.array(*cells))).select(*LOAD, "row_count", "nulls")

    return reduce(DataFrame.unionAll, (counts(*t) for t in tables.items()))


def load_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values of every load and column with the ``share`` of its non-NULL rows that each stands for.

    Numbers (``number``) are given by quantiles, categories (``category``) one by one.
    """
    grid = [(i + 0.5) / QUANTILES for i in range(QUANTILES)]
    parts = []
    for name, df in tables.items():
        loads = _loads(df)
        numbers = {c: F.expr(e).cast("bigint") for c, e in NUMBERS.items() if c in df.columns}
        points = loads.groupBy("day").agg(*(F.percentile_approx(e, grid, 20 * QUANTILES).alias(c) for c, e in numbers.items()))
        parts += [points.select(*_labels(name, c), F.explode(c).alias("number"), F.lit(None).cast("string").alias("category"),
                                F.lit(1 / QUANTILES).alias("share")) for c in numbers]
        for c in CATEGORIES:
            if c in df.columns:
                each = loads.where(F.col(c).isNotNull()).groupBy("day", c).agg(F.count("*").alias("n"))
                share = F.col("n") / F.sum("n").over(Window.partitionBy("day"))
                parts.append(each.select(*_labels(name, c), F.lit(None).cast("bigint").alias("number"), F.col(c).alias("category"), share.alias("share")))
    values = reduce(DataFrame.unionAll, parts)
    return values.groupBy(*LOAD, "number", "category").agg(F.sum("share").alias("share"))


def load_drift(counts: DataFrame, values: DataFrame, strictness: float = 1.95) -> DataFrame:
    """Every load after a table's first, per column, with its ``distance`` from the load before.

    That is the largest difference between the shares of rows up to any value. ``shifted`` tells whether
    it is more than chance explains in loads of these sizes. Both are NULL if either load has no value.
    """
    order = Window.partitionBy("table_name", "column_name").orderBy("day")
    filled = F.col("row_count") - F.col("nulls")
    counts = counts.select("*", filled.alias("filled"), F.lag(filled).over(order).alias("before"), F.lead("day").over(order).alias("next"))
    # The values of a load count for it, and against the next one.
    sides = F.inline(F.array(F.struct(F.col("day").alias("load"), F.col("share").alias("part")),
                             F.struct(F.col("next").alias("load"), (-F.col("share")).alias("part"))))
    parts = (values.join(counts.select(*LOAD, "next"), LOAD).select("table_name", "column_name", "number", "category", sides)
             .where(F.col("load").isNotNull()).withColumnRenamed("load", "day")
             .groupBy(*LOAD, "number", "category").agg(F.sum("part").alias("part")))
    upto = F.sum("part").over(Window.partitionBy(*LOAD).orderBy("number", "category"))
    distances = parts.select(*LOAD, F.abs(upto).alias("gap")).groupBy(*LOAD).agg(F.max("gap").alias("distance"))
    known = (F.col("filled") > 0) & (F.col("before") > 0)
    limit = F.lit(strictness) * F.sqrt(1 / F.col("filled") + 1 / F.col("before"))
    return (counts.where(F.col("before").isNotNull()).join(distances, LOAD, "left")
            .select(*LOAD, "row_count", "nulls", F.when(known, F.col("distance")).alias("distance"),
                    F.when(known, F.col("distance") > limit).alias("shifted")))
