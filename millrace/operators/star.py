"""Star schema: version dimensions, their members in force at a time, and rows for unknown members.

Members have text keys made from their natural ones, such as ``17-3`` for customer 17 as of extract 3. They
stay the same when a dimension is built anew, so facts stored earlier keep pointing at the right rows, and
no numbering has to pass all members. ``unknown`` is the member for whatever finds no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.history import HistorySpec

UNKNOWN = "unknown"


def known_or_unknown(key: Column) -> Column:
    return F.coalesce(key, F.lit(UNKNOWN))


def with_unknown_member(dimension: DataFrame, key: str) -> DataFrame:
    """``dimension`` and one more row, whose key is ``unknown`` and whose attributes are NULL."""
    row = [F.lit(UNKNOWN if f.name == key else None).cast(f.dataType).alias(f.name) for f in dimension.schema.fields]
    return dimension.unionByName(dimension.sparkSession.range(1).select(*row))


def version_dimension(history: DataFrame, spec: HistorySpec, member: str) -> DataFrame:
    """One member per version of a type-2 history, and the unknown one."""
    key = F.concat_ws("-", spec.key, spec.order_col).alias(member)
    return with_unknown_member(history.select(key, *spec.columns), member)


def with_version_in_force(rows: DataFrame, dimension: DataFrame, spec: HistorySpec, member: str, at: str) -> DataFrame:
    """``rows`` with the key of the version in force at the time ``at``; of several, the one that began last.

    A key has at most one version per extract, so its versions fit into one row. Each of ``rows`` meets that
    row alone and is never multiplied, and a key that most rows share can be split over many tasks.
    """
    version = F.struct("valid_from", spec.order_col, "valid_to", "is_current", member)
    versions = (dimension.where(F.col(member) != UNKNOWN).groupBy(spec.key)
                .agg(F.collect_list(version).alias("_versions")))

    def in_force(v: Column) -> Column:
        return (v["valid_from"] <= F.col(at)) & (v["is_current"] | (F.col(at) < v["valid_to"]))

    found = F.array_max(F.filter("_versions", in_force))[member]
    return rows.join(versions, spec.key, "left").withColumn(member, known_or_unknown(found)).drop("_versions")


def day_dimension(times: DataFrame, time: str) -> DataFrame:
    """One member per UTC day on which ``times`` has a row, and the unknown one."""
    days = times.select(F.to_date(time).alias("day")).where("day is not null").distinct()
    return with_unknown_member(days.select(
        F.col("day").cast("string").alias("day_key"), "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"),
        F.month("day").alias("month"), F.weekday("day").alias("weekday")), "day_key")
