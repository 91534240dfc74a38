"""Layered table storage: every table lives in numbered versions below ``<layer>/<table>``.

A write goes to a new version and never touches what readers see. The version counts once the
warehouse's log names it, and one log entry can name new versions of many tables at once
(:meth:`Warehouse.together`), so readers find the old rows of all of them or the new ones, also when a
run stops midway. A :class:`Warehouse` keeps the versions it first saw, so readers that began earlier
finish on the old rows. Small files that frequent loads leave behind are merged by :meth:`Warehouse.compact`.
Replaced versions stay until :meth:`Warehouse.remove_replaced` or whoever manages the storage removes them.

Tables that are merged into step by step carry a log of their own, see :class:`VersionedTable`,
:class:`HistoryTable` and :class:`BucketedTable`. Row counts and quality figures are taken from the
stored files: a Parquet row count comes from the file footers and a figure reads only its own columns.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _stored_rows(spark: SparkSession, path: str) -> int:
    df = read_if_exists(spark, path)
    return 0 if df is None else df.count()


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet to ``path`` and return the number of rows written."""
    spark = df.sparkSession
    before = _stored_rows(spark, path) if mode == "append" else 0
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return _stored_rows(spark, path) - before


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists on its Hadoop file system; None when the session cannot tell."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))
    except Exception:
        return None


def figures_of(tables: list[tuple[str, DataFrame, dict]]) -> dict[str, dict]:
    """Row count and named metrics of several tables, computed in one job.

    Each entry is ``(name, df, {metric: aggregate expression})``; the result maps each name to
    ``{"rows": n, metric: value, ...}``.
    """
    names = sorted({m for _, _, metrics in tables for m in metrics})
    parts = []
    for name, df, metrics in tables:
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                            *[(metrics[m] if m in metrics else F.lit(None)).cast("bigint").alias(m) for m in names])
                     .select(F.lit(name).alias("_name"), "rows", *names))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return {r["_name"]: {k: (int(v) if v is not None else 0) for k, v in r.asDict().items() if k != "_name"}
            for r in union.collect()}


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    if path_exists(spark, path) is False:
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# Compacted tables have files of about this size.
FILE_BYTES = 64 * 1024 * 1024


def stored_files(spark: SparkSession, paths: list[str]) -> tuple[int, int]:
    """Number and bytes of the Parquet files in ``paths`` that hold rows."""
    files = spark.read.parquet(*paths).select("_metadata.file_path", "_metadata.file_size").distinct()
    count, size = files.agg(F.count(F.lit(1)), F.sum("file_size")).first()
    return count, size or 0


def in_few_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The rows in ``paths``, to be written to as few files of ``FILE_BYTES`` as they need. Nothing is shuffled."""
    count, size = stored_files(spark, paths)
    return spark.read.option("mergeSchema", "true").parquet(*paths).coalesce(max(1, min(count, 1 + size // FILE_BYTES)))


def _remove_folder(spark: SparkSession, path: str) -> None:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def _files(path: str) -> str:
    """The Parquet files in ``path`` as a table in SQL."""
    return "parquet.`" + path.replace("`", "``") + "`"


def _quoted(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


class Warehouse:
    """Bronze, silver and gold tables stored below ``root``. One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seen: dict[tuple[str, str], int] | None = None
        self._pending: dict[tuple[str, str], int] | None = None
        self._named: set[tuple[str, str]] = set()
        # Version folders that did not exist before this object wrote them.
        self._made: set[str] = set()

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_versions"

    def versions(self) -> dict[tuple[str, str], int]:
        """The current version of every table, as this object first saw it or has written it since."""
        if self._seen is None:
            log = read_if_exists(self.spark, self.log_path)
            # One row per table reaches the Spark driver.
            rows = [] if log is None else log.groupBy("layer", "table_name").agg(F.max_by("version", "entry").alias("version")).collect()
            self._seen = {(r["layer"], r["table_name"]): r["version"] for r in rows}
        return self._seen | (self._pending or {})

    def _show(self, versions: dict[tuple[str, str], int]) -> None:
        """Let readers see these versions, all at once."""
        if self._pending is not None:
            self._pending |= versions
            return
        self.versions()
        log = read_if_exists(self.spark, self.log_path)
        entry = 1 if log is None else log.agg(F.max("entry")).first()[0] + 1
        rows = [(entry, layer, table, version) for (layer, table), version in versions.items()]
        (self.spark.createDataFrame(rows, "entry BIGINT, layer STRING, table_name STRING, version INT")
         .coalesce(1).write.mode("append").parquet(self.log_path))
        self._seen |= versions
        for layer, table in self._named & versions.keys():
            self.publish(layer, table)

    @contextmanager
    def together(self) -> Iterator[None]:
        """Show all tables written in this block at its end, or none if it fails. The block itself reads them at once."""
        self.versions()
        self._pending = {}
        try:
            yield
            found, self._pending = self._pending, None
            if found:
                self._show(found)
        finally:
            self._pending = None

    def overwrite_unmeasured(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace rows and schema of ``layer.table`` without taking any figure."""
        version = self.versions().get((layer, table), 0) + 1
        path = f"{self.path(layer, table)}/v={version}"
        if path_exists(self.spark, path) is False:
            self._made.add(path)
        df.write.mode("overwrite").parquet(path)
        self._show({(layer, table): version})

    def overwrite(self, df: DataFrame, layer: str, table: str) -> int:
        """Replace rows and schema of ``layer.table``; return the rows written."""
        self.overwrite_unmeasured(df, layer, table)
        return self.read(layer, table).count()

    def append(self, df: DataFrame, layer: str, table: str) -> int:
        """Append rows of the same schema to ``layer.table`` (created when absent)."""
        known = self.versions().get((layer, table))
        written = write_counted(df, f"{self.path(layer, table)}/v={known or 1}", "append")
        if known is None:
            self._show({(layer, table): 1})
        return written

    def show_history(self, layer: str, table: str) -> None:
        """Let readers of ``layer.table`` see the latest committed version of a history."""
        self._show({(layer, table): self.scd2_history(layer, table).current_version()})

    def exists(self, layer: str, table: str) -> bool:
        return (layer, table) in self.versions()

    def read(self, layer: str, table: str) -> DataFrame:
        version = self.versions()[layer, table]
        history = self.scd2_history(layer, table)
        return history.read(version) if history.commits() else self.spark.read.parquet(f"{self.path(layer, table)}/v={version}")

    def publish(self, layer: str, table: str) -> None:
        """Let SQL read a stored table as ``layer.table``, from now on also what this object writes there later."""
        version = self.versions()[layer, table]
        history = self.scd2_history(layer, table)
        statement = history.as_sql(version) if history.commits() else f"SELECT * FROM {_files(f'{self.path(layer, table)}/v={version}')}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{_quoted(f'{self.root}/{layer}')}'")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{table}` AS {statement}")
        self._named.add((layer, table))

    def data_paths(self, layer: str, table: str) -> list[str]:
        """The folders that hold the current rows of ``layer.table``."""
        version = self.versions()[layer, table]
        history = self.scd2_history(layer, table)
        return history.data_paths(version) if history.commits() else [f"{self.path(layer, table)}/v={version}"]

    def compact(self, layer: str, table: str) -> None:
        """Merge the files of ``layer.table`` into few large ones, as a new version with the same rows."""
        history = self.scd2_history(layer, table)
        if history.commits():
            history.compact()
            self.show_history(layer, table)
        else:
            self.overwrite_unmeasured(in_few_files(self.spark, self.data_paths(layer, table)), layer, table)

    @property
    def readers_path(self) -> str:
        return f"{self.root}/_readers"

    @contextmanager
    def reading(self) -> Iterator[Warehouse]:
        """The tables as they are now. Their files stay until the block ends, whatever is replaced meanwhile."""
        reader = uuid.uuid4().hex

        def note(entry: int, ended: bool) -> None:
            row = [(reader, entry, ended, dt.datetime.now(dt.timezone.utc))]
            (self.spark.createDataFrame(row, "reader STRING, entry BIGINT, ended BOOLEAN, noted_at TIMESTAMP")
             .coalesce(1).write.mode("append").parquet(self.readers_path))

        log = read_if_exists(self.spark, self.log_path)
        entry = 0 if log is None else log.agg(F.max("entry")).first()[0]
        # Versions are looked up after this note, so whoever removes files before seeing it spares them.
        note(entry, False)
        found = Warehouse(self.spark, self.root)
        found.versions()
        try:
            yield found
        finally:
            note(entry, True)

    def remove_replaced(self, abandoned_after: dt.timedelta = dt.timedelta(days=7)) -> int:
        """Remove the versions that this object wrote and replaced, unless a reader may need them; return their number.

        Readers are those in a :meth:`reading` block; one that has not ended for ``abandoned_after`` no longer counts.
        Older versions of a history count as replaced once it is compacted.
        """
        log, readers = read_if_exists(self.spark, self.log_path), read_if_exists(self.spark, self.readers_path)
        if log is None or self._pending is not None:
            return 0
        first = None
        if readers is not None:
            since = dt.datetime.now(dt.timezone.utc) - abandoned_after
            running = readers.groupBy("reader").agg(F.min("entry").alias("entry"), F.bool_or("ended").alias("ended"), F.min("noted_at").alias("began"))
            first = running.where(~F.col("ended") & (F.col("began") > F.lit(since))).agg(F.min("entry")).first()[0]
        removed = 0
        for row in log.groupBy("layer", "table_name").agg(F.max("entry").alias("entry"), F.max_by("version", "entry").alias("version")).collect():
            if first is not None and first < row["entry"]:
                continue
            layer, table = row["layer"], row["table_name"]
            history = self.scd2_history(layer, table)
            oldest = history.state().get("oldest", 1) if history.commits() else row["version"]
            for path in [f"{self.path(layer, table)}/v={v}" for v in range(1, oldest)]:
                if path in self._made:
                    _remove_folder(self.spark, path)
                    self._made.remove(path)
                    removed += 1
        return removed

    def rewrite_stored_rows(self, layer: str, table: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``change`` to the rows of every stored version, replaced and unfinished ones included.

        ``change`` keeps the columns and the number of rows. All versions are rewritten by one job.
        """
        if path_exists(self.spark, self.path(layer, table)) is False:
            return
        stored = self.spark.read.option("mergeSchema", "true").parquet(self.path(layer, table))
        places = [c for c in ("v", HistoryTable.FLAG if self.scd2_history(layer, table).commits() else "v") if c in stored.columns]
        (change(stored).select(stored.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*dict.fromkeys(places)).parquet(self.path(layer, table)))

    def history(self, layer: str, table: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(layer, table))

    def scd2_history(self, layer: str, table: str) -> HistoryTable:
        return HistoryTable(self.spark, self.path(layer, table), self._made)


def add_segment(segments: list[list[int]], version: int) -> tuple[list[int], list[list[int]]]:
    """Versions whose rows a new segment takes over, and the segments afterwards.

    A segment is ``[version, loads]``, the number of loads whose rows it holds. A new one takes over every
    last segment that holds no more loads than itself, so after ``n`` loads there are at most ``log2(n) + 1``
    segments, and a row has been rewritten as many times.
    """
    kept, taken, loads = [list(s) for s in segments], [], 1
    while kept and kept[-1][1] <= loads:
        last = kept.pop()
        taken.append(last[0])
        loads += last[1]
    return taken, [*kept, [version, loads]]


class VersionedTable:
    """A table whose every change is a new version plus one commit-log row.

    Version ``n`` lives in ``<path>/v=<n>/<part>`` (one or more parts, such as a history and its
    side tables, committed together); ``<path>/_commits`` lists committed versions with the id of
    what each applied (an extract or a micro-batch) and which older versions still hold rows. A version
    only counts once its commit row exists, so a run that stops between writing data and logging the
    commit leaves no visible change, and a restart simply writes that version again. The log holds one
    small row per applied id, which is all that reaches the Spark driver.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log: list[dict] | None = None

    @property
    def commits_path(self) -> str:
        return f"{self.path}/_commits"

    def version_path(self, version: int, part: str = "data") -> str:
        return f"{self.path}/v={version}/{part}"

    def commits(self, refresh: bool = False) -> list[dict]:
        """Committed versions in order; read from storage once, then kept up to date by :meth:`commit`.

        One writer per table is assumed; pass ``refresh`` to see another writer's commits.
        """
        if self._log is None or refresh:
            log = read_if_exists(self.spark, self.commits_path)
            rows = [] if log is None else [r.asDict() for r in log.orderBy("version").collect()]
            self._log = [row | {"state": json.loads(row["state"])} for row in rows]
        return list(self._log)

    def current_version(self) -> int | None:
        commits = self.commits()
        return commits[-1]["version"] if commits else None

    def applied_ids(self) -> set[int]:
        return {c["applied_id"] for c in self.commits()}

    def state(self, version: int | None = None) -> dict:
        """What a version's commit noted besides its rows (of the latest version by default)."""
        found = [c for c in self.commits() if version is None or c["version"] == version]
        return found[-1]["state"] if found else {}

    def read(self, version: int | None = None, part: str = "data") -> DataFrame | None:
        """A committed part (latest version by default), or None before the first commit."""
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version, part))

    def write_version(self, df: DataFrame, version: int, part: str = "data") -> int:
        """Write one part of ``version`` (not visible until committed); return the rows written."""
        return write_counted(df, self.version_path(version, part), "overwrite")

    def read_segments(self, part: str) -> DataFrame | None:
        """All rows that the loads so far added to an accumulating ``part``, or None before the first."""
        paths = [self.version_path(v, part) for v, _ in self.state().get(part, [])]
        return self.spark.read.parquet(*paths) if paths else None

    def write_segment(self, df: DataFrame, version: int, part: str) -> dict:
        """Add rows to an accumulating ``part``; the result belongs into the commit's state."""
        taken, segments = add_segment(self.state().get(part, []), version)
        if taken:
            df = df.unionByName(self.spark.read.parquet(*[self.version_path(v, part) for v in taken]))
        df.write.mode("overwrite").parquet(self.version_path(version, part))
        return {part: segments}

    def commit(self, version: int, applied_id: int, rows: int, state: dict | None = None) -> None:
        entry = self.spark.createDataFrame(
            [(version, applied_id, rows, json.dumps(state or {}), dt.datetime.now(dt.timezone.utc))],
            "version INT, applied_id BIGINT, rows BIGINT, state STRING, committed_at TIMESTAMP",
        )
        entry.coalesce(1).write.mode("append").parquet(self.commits_path)
        if self._log is not None:
            self._log.append({"version": version, "applied_id": applied_id, "rows": rows, "state": state or {}})


class HistoryTable(VersionedTable):
    """A type-2 history stored as segments of closed rows plus the open rows of each version.

    A closed row never changes again, so a version writes only the rows it closed
    (``is_current=false``) and every open row after it (``is_current=true``). Closed rows of several
    versions are merged into one segment now and then, so that a history of many extracts is still read
    from a few folders. A commit's state names the segments that count and the extracts applied so far.
    """

    FLAG = "is_current"

    def __init__(self, spark: SparkSession, path: str, made: set[str] | None = None):
        super().__init__(spark, path)
        self._made = set() if made is None else made

    def _part_path(self, version: int, current: bool) -> str:
        return f"{self.path}/v={version}/{self.FLAG}={'true' if current else 'false'}"

    def _stored(self, version: int) -> list[tuple[str, bool]]:
        """The folders that hold the history after ``version``, and whether their rows are open."""
        parts = [(version, True), *[(v, False) for v, _ in self.state(version).get("closed", [])]]
        found = [(self._part_path(v, current), current) for v, current in parts]
        return [(path, current) for path, current in found if path_exists(self.spark, path) is not False]

    def write_history_version(self, df: DataFrame, version: int, base: int | None = None) -> tuple[int, list[list[int]]]:
        """Write the rows that a version closes or keeps open on top of version ``base`` (the latest by default).

        Returns the rows written and the segments of closed rows for the commit.
        """
        base = self.current_version() if base is None else base
        taken, segments = add_segment(self.state(base).get("closed", []) if base else [], version)
        older = self._read([(self._part_path(v, False), False) for v in taken if path_exists(self.spark, self._part_path(v, False)) is not False])
        if older is not None:
            df = df.unionByName(older, allowMissingColumns=True)
        path = f"{self.path}/v={version}"
        if path_exists(self.spark, path) is False:
            self._made.add(path)
        df.write.mode("overwrite").partitionBy(self.FLAG).parquet(path)
        return _stored_rows(self.spark, path), segments

    def as_sql(self, version: int | None = None) -> str:
        """A statement that reads the whole history after ``version`` (the latest by default)."""
        def columns(path: str) -> str:
            if not self.state().get("added"):
                return "*"
            stored = self.spark.read.parquet(path).columns
            return ", ".join(f"`{c}`" if c in stored else f"NULL AS `{c}`" for c in self.read(version).columns if c != self.FLAG)

        return " UNION ALL ".join(f"SELECT {columns(path)}, {str(current).lower()} AS {self.FLAG} FROM {_files(path)}"
                                  for path, current in self._stored(version or self.current_version()))

    def data_paths(self, version: int | None = None) -> list[str]:
        """The folders that hold the history after ``version`` (the latest by default)."""
        return [path for path, _ in self._stored(version or self.current_version())]

    def compact(self) -> None:
        """Commit the same history as one new version in few files.

        Earlier versions are no longer needed from then on: taking back an older extract builds the history anew.
        """
        last = self.commits()[-1]
        version, rows = last["version"] + 1, 0
        if path_exists(self.spark, f"{self.path}/v={version}") is False:
            self._made.add(f"{self.path}/v={version}")
        for current in (True, False):
            paths = [path for path, flag in self._stored(last["version"]) if flag == current]
            if paths:
                rows += write_counted(in_few_files(self.spark, paths), self._part_path(version, current))
        loads = sum(n for _, n in last["state"].get("closed", []))
        self.commit(version, last["applied_id"], rows, last["state"] | {"closed": [[version, loads]] if loads else [], "oldest": version})

    def _read(self, parts: list[tuple[str, bool]]) -> DataFrame | None:
        # Versions written before the source added a column lack it.
        merge = str(bool(self.state().get("added"))).lower()
        found = None
        for current in (True, False):
            paths = [path for path, flag in parts if flag == current]
            if paths:
                rows = self.spark.read.option("mergeSchema", merge).parquet(*paths).withColumn(self.FLAG, F.lit(current))
                found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
        return found

    def read_open(self, version: int | None = None) -> DataFrame | None:
        """The open rows after ``version`` (the latest by default)."""
        version = self.current_version() if version is None else version
        return None if version is None else self._read([(p, c) for p, c in self._stored(version) if c])

    def read(self, version: int | None = None, part: str = "rows") -> DataFrame | None:
        """The whole history after ``version`` (the latest by default), or None before the first commit."""
        version = self.current_version() if version is None else version
        return None if version is None else self._read(self._stored(version))


class BucketedTable(VersionedTable):
    """A table merged into by key: a version holds only the buckets of keys that it touched.

    A row's bucket is a hash of its key. A commit's state tells for every bucket which version holds it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 64):
        super().__init__(spark, path)
        self.key, self.buckets = key, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _read_buckets(self, places: dict[str, int]) -> DataFrame | None:
        paths = [f"{self.path}/v={version}/bucket={bucket}" for bucket, version in places.items()]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, version: int | None = None, part: str = "rows") -> DataFrame | None:
        return self._read_buckets(self.state(version).get("buckets", {}))

    def replace(self, fresh: DataFrame, keys: DataFrame, applied_id: int) -> None:
        """Put ``fresh`` in the place of all rows whose key is in ``keys`` (one column), and commit."""
        version = (self.current_version() or 0) + 1
        places = self.state().get("buckets", {})
        # At most one value per bucket reaches the Spark driver.
        touched = {str(r[0]) for r in keys.select(self.bucket()).distinct().collect()}
        before = self._read_buckets({b: v for b, v in places.items() if b in touched})
        rows = fresh if before is None else fresh.unionByName(before.join(keys, self.key, "left_anti"))
        path = f"{self.path}/v={version}"
        rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        # Without any row left there is no file.
        written = read_if_exists(self.spark, path)
        counts = {} if written is None else {str(r["bucket"]): r["count"] for r in written.groupBy("bucket").count().collect()}
        kept = {b: v for b, v in places.items() if b not in touched}
        self.commit(version, applied_id, sum(counts.values()), {"buckets": kept | dict.fromkeys(counts, version)})
