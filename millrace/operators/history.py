"""Type-2 slowly changing dimension history (SCD2) without a MERGE statement.

A history holds one row per version of a key: the columns of the snapshot row that opened it,
``scd_hash`` (fingerprint of the tracked columns), ``valid_from`` (the opening row's source
time), ``valid_to`` (the source time of the row that replaced it, NULL while open) and
``is_current``. Applying a snapshot compares each key's open version with the snapshot row by
hash: a new key opens a version, a different hash closes the open version and opens another,
an equal hash or an absent key changes nothing (keys are never deleted).

Two ways of computing the same result are offered:

* :func:`apply_snapshot` derives the next history from the previous one and one snapshot, with a
  single full outer join of the open rows (closed rows pass through without a shuffle). This is
  the incremental step that :class:`millrace.plans.history.HistoryJob` commits per extract.
* :func:`history_from_snapshots` rebuilds the whole history from every snapshot at once with
  one window pass per key. It relies on the fact that after a key appears in a snapshot its
  open version always carries that row's hash, so "changed" simply means "differs from the
  key's previous appearance". Each window partition holds one key's appearances, at most one
  per snapshot (repeats and colliding rows are settled before by a mergeable aggregate), so no
  partition grows with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.hashing import plain_number, row_hash

HISTORY_COLUMNS = ("scd_hash", "valid_from", "valid_to", "is_current")


@dataclass(frozen=True)
class HistorySpec:
    """What identifies, what is tracked and what is carried in a dimension history."""

    entity: str
    key: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...]          # further columns copied from the opening row
    source_time: str = "updated_at"   # parsed source time that opens and closes versions
    order_col: str = "extract_id"     # order in which snapshots are applied
    added: tuple[tuple[str, str], ...] = ()   # name and type of carried columns that not every snapshot has

    @property
    def row_columns(self) -> tuple[str, ...]:
        return (self.key, *self.tracked, *self.carried, *[name for name, _ in self.added])

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.row_columns, *HISTORY_COLUMNS)


# Customer history: names, email and tier are tracked; dates and the extract are carried along.
CUSTOMER_HISTORY = HistorySpec(
    entity="customers",
    key="customer_id",
    tracked=("first_name", "last_name", "email", "loyalty_tier"),
    carried=("signup_date", "updated_at", "extract_id"),
)

# Product history: name, category and price are tracked.
PRODUCT_HISTORY = HistorySpec(
    entity="products",
    key="product_id",
    tracked=("product_name", "category", "unit_price"),
    carried=("updated_at", "extract_id"),
)


def with_added_columns(rows: DataFrame, spec: HistorySpec) -> DataFrame:
    """``rows`` with NULL in each added column that they lack."""
    return rows.withColumns({name: F.lit(None).cast(kind) for name, kind in spec.added if name not in rows.columns})


def snapshot_rows(bronze: DataFrame, spec: HistorySpec) -> DataFrame:
    """One row per key and snapshot in history layout, with ``scd_hash``; rows without a key are left out.

    Of several rows for a key in one snapshot the one with the latest source time counts, then the
    greatest fingerprint, then the greatest other carried and tracked values (NULL least). That is one
    aggregate per ``(key, snapshot)`` whose partial (map-side) stage merges a key's rows wherever they
    sit, so even a key repeated across a third of the input never gathers in one task. Picks of parts of
    a snapshot can be picked from again and give the pick of the whole.
    """
    key, order = spec.key, spec.order_col
    rows = with_hash(with_added_columns(bronze, spec).select(*spec.row_columns), spec).where(F.col(key).isNotNull())
    others = [c for c in spec.carried if c not in (spec.source_time, order)]
    ranked = F.struct(*[F.col(c) for c in (spec.source_time, "scd_hash", *others, *spec.tracked, *[name for name, _ in spec.added])])
    picked = rows.groupBy(key, order).agg(F.max(ranked).alias("_row"))
    return picked.select(*[F.col(c) if c in (key, order) else F.col(f"_row.{c}").alias(c) for c in (*spec.row_columns, "scd_hash")])


def with_hash(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Append ``scd_hash`` over the tracked columns (NULLs skipped, ``||`` separated)."""
    types = dict(df.dtypes)
    values = [plain_number(c) if types[c] == "double" else F.col(c) for c in spec.tracked]
    return df.withColumn("scd_hash", row_hash(values))


def initial_load(snapshot: DataFrame, spec: HistorySpec) -> DataFrame:
    """Open one version per row of a snapshot from :func:`snapshot_rows`."""
    return snapshot.select(
        *[F.col(c) for c in spec.row_columns],
        F.col("scd_hash"),
        F.col(spec.source_time).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def current_rows(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.where(F.col("is_current"))


def apply_snapshot(history: DataFrame, snapshot: DataFrame, spec: HistorySpec) -> DataFrame:
    """The history after applying one snapshot from :func:`snapshot_rows` (rules in the module notes)."""
    key = spec.key
    cols = spec.columns
    closed = history.where(~F.col("is_current")).select(*cols)
    opened = history.where(F.col("is_current")).select(F.col(key).alias("_k"), F.struct(*cols).alias("o"))

    snap_struct = F.struct(
        *[F.col(c) for c in spec.row_columns],
        F.col("scd_hash"),
        F.col(spec.source_time).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    snap = snapshot.select(F.col(key).alias("_k"), snap_struct.alias("s"))

    o, s = F.col("o"), F.col("s")
    changed = o.isNotNull() & s.isNotNull() & (o["scd_hash"] != s["scd_hash"])
    old_out = F.when(o.isNotNull(),
                     o.withField("valid_to", F.when(changed, s["valid_from"]).otherwise(o["valid_to"]))
                      .withField("is_current", ~changed))
    new_out = F.when(s.isNotNull() & (o.isNull() | changed), s)
    joined = opened.join(snap, "_k", "full_outer")
    touched = joined.select(F.inline(F.array_compact(F.array(old_out, new_out))))
    return closed.unionByName(touched.select(*cols))


def detect_changes(history: DataFrame | None, snapshot: DataFrame, spec: HistorySpec) -> DataFrame:
    """``(key, change_type)`` for every key open in ``history`` or present in ``snapshot``."""
    key = spec.key
    snap = snapshot.select(key, F.col("scd_hash").alias("_new"))
    if history is None:
        return snap.select(key, F.lit("new").alias("change_type"))
    opened = current_rows(history).select(key, F.col("scd_hash").alias("_old"))
    j = opened.join(snap, key, "full_outer")
    return j.select(
        key,
        F.when(F.col("_old").isNull(), "new")
        .when(F.col("_new").isNull(), "absent")
        .when(F.col("_old") == F.col("_new"), "unchanged")
        .otherwise("changed").alias("change_type"),
    )


def history_from_snapshots(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """The history after applying every snapshot in ``spec.order_col`` order, in one pass.

    ``snapshots`` holds bronze rows of all snapshots (with parsed dates).
    """
    return history_from_rows(snapshot_rows(snapshots, spec), spec)


def history_from_rows(rows: DataFrame, spec: HistorySpec) -> DataFrame:
    """The history after applying all ``rows`` of :func:`snapshot_rows`; open rows of an earlier history may be among them."""
    key, order = spec.key, spec.order_col
    w = Window.partitionBy(key).orderBy(order)
    keep = F.lag("scd_hash").over(w).isNull() | (F.lag("scd_hash").over(w) != F.col("scd_hash"))
    versions = rows.withColumn("_keep", keep).where(F.col("_keep")).drop("_keep")
    next_from = F.lead(spec.source_time).over(w)
    has_next = F.lead(order).over(w).isNotNull()
    return versions.select(
        *spec.row_columns,
        "scd_hash",
        F.col(spec.source_time).alias("valid_from"),
        F.when(has_next, next_from).cast("timestamp").alias("valid_to"),
        (~has_next).alias("is_current"),
    )


def change_types_by_snapshot(snapshots: DataFrame, spec: HistorySpec, snapshot_ids: list[int]) -> DataFrame:
    """``(order_col, key, change_type)`` for every snapshot and every key open before it or in it.

    Each key's appearances (one per snapshot at most) are gathered into a short array, and the
    classification is evaluated with array expressions; ``snapshot_ids`` is the ordered list of
    all snapshot ids, a handful of values.
    """
    key, order = spec.key, spec.order_col
    rows = snapshot_rows(snapshots, spec)
    apps = F.array_sort(F.collect_list(F.struct(F.col(order).alias("k"), F.col("scd_hash").alias("h"))))
    per_key = rows.groupBy(key).agg(apps.alias("apps"))
    all_ids = F.array(*[F.lit(int(i)) for i in sorted(snapshot_ids)])
    first = F.col("apps")[0]["k"]

    def classify(k: Column) -> Column:
        cur = F.filter("apps", lambda a: a["k"] == k)
        prev = F.filter("apps", lambda a: a["k"] < k)
        kind = (F.when(F.size(cur) == 0, F.lit("absent"))
                .when(F.size(prev) == 0, F.lit("new"))
                .when(F.element_at(prev, -1)["h"] == cur[0]["h"], F.lit("unchanged"))
                .otherwise(F.lit("changed")))
        return F.struct(k.alias(order), kind.alias("change_type"))

    per_snapshot = F.transform(F.filter(all_ids, lambda k: k >= first), classify)
    return (per_key.select(key, F.inline(per_snapshot))
            .select(F.col(order).cast("int").alias(order), key, "change_type"))


def version_counts(change_types: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per snapshot: keys by change type, then open rows and versions right after applying it."""
    order = spec.order_col
    per = change_types.groupBy(order).agg(
        *[F.count_if(F.col("change_type") == t).alias(f"{t}_keys") for t in ("new", "changed", "unchanged", "absent")]
    )
    # One row per snapshot: a window over this tiny table is cheap.
    upto = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select(
        F.lit(spec.entity).alias("entity"),
        F.col(order).cast("int").alias(order),
        "new_keys", "changed_keys", "unchanged_keys", "absent_keys",
        F.sum("new_keys").over(upto).cast("bigint").alias("open_rows"),
        F.sum(F.col("new_keys") + F.col("changed_keys")).over(upto).cast("bigint").alias("total_versions"),
    )


def keys_without_one_open_row(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """``(entity, key_id, open_rows)`` for every key whose count of open versions is not 1."""
    return (history.groupBy(spec.key)
            .agg(F.count_if(F.col("is_current")).alias("open_rows"))
            .where(F.col("open_rows") != 1)
            .select(F.lit(spec.entity).alias("entity"), F.col(spec.key).alias("key_id"), "open_rows"))
