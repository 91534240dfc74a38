"""Persisted SCD2 histories, committed once per applied extract.

:class:`HistoryJob` applies each extract not yet recorded in the table's commit log, in extract
order. Closing the replaced versions and opening their successors are computed together from
the open versions alone and written as one new version of the table (the newly closed rows plus
the open rows, see :class:`millrace.sources.warehouse.HistoryTable`), so no committed state ever
has a key without an open version and an extract costs the open rows, not the whole history. A run that
stops anywhere (even after the data of a version is written but before its commit row) resumes from the
last committed extract; an extract already committed is skipped, so re-applying it changes nothing.

An extract can also be taken back or delivered again after later ones were applied. The history then goes
back to the version before that extract and takes the later ones again, in one pass and one commit.

A source may add columns and reorder the others. The history carries a new column from the first extract that
has it, see :meth:`HistoryJob.take_up`. Versions that are stored already, and those opened by extracts without
the column, have NULL there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators import history as hist
from millrace.operators.ingest import IngestSpec, bronze_table
from millrace.sources.raw import raw_schema
from millrace.sources.warehouse import HistoryTable

StageHook = Callable[[str, int, int], None]


class HistoryJob:
    """Keeps one versioned history table up to date with arriving snapshots."""

    def __init__(self, table: HistoryTable, spec: hist.HistorySpec):
        self.table = table
        self.spec = replace(spec, added=tuple(table.state().get("added", {}).items()) or spec.added)

    def _ids(self, name: str) -> list[int]:
        return self.table.state().get(name, [])

    def take_up(self, columns: dict[str, str]) -> None:
        """Carry further ``columns`` (name to type) from the next extract on. They are not tracked."""
        fresh = {name: kind for name, kind in columns.items() if name not in self.spec.columns}
        self.spec = replace(self.spec, added=(*self.spec.added, *fresh.items()))

    def pending_extracts(self, snapshots: DataFrame) -> list[int]:
        """Extract ids present in ``snapshots`` that are neither applied nor withdrawn, in apply order."""
        # One value per extract: a handful of rows reach the driver.
        ids = sorted(r[0] for r in snapshots.select(self.spec.order_col).distinct().collect())
        return [i for i in ids if i not in self._ids("applied") and i not in self._ids("withdrawn")]

    def apply_extract(self, snapshots: DataFrame, extract_id: int, on_stage: StageHook | None = None, batch: int | None = None) -> None:
        """Apply one extract in its place among those applied and commit it.

        An extract applied before is replaced. ``snapshots`` also holds all later extracts that are applied.
        """
        applied = sorted({*self._ids("applied"), extract_id})
        self._rebuild(snapshots, applied, extract_id, [i for i in self._ids("withdrawn") if i != extract_id], on_stage, batch)

    def withdraw(self, snapshots: DataFrame, extract_id: int) -> None:
        """Take an applied extract back, as if it had never been delivered; later runs leave it out."""
        if extract_id in self._ids("applied"):
            self._rebuild(snapshots, [i for i in self._ids("applied") if i != extract_id], extract_id,
                          [*self._ids("withdrawn"), extract_id])

    def _rebuild(self, snapshots: DataFrame, applied: list[int], since: int, withdrawn: list[int],
                 on_stage: StageHook | None = None, batch: int | None = None) -> None:
        """Commit the history of the extracts ``applied``, of which those before ``since`` are unchanged."""
        spec, table = self.spec, self.table
        earlier = [i for i in applied if i < since]
        # The latest version that holds exactly the earlier extracts and is still stored.
        oldest = table.state().get("oldest", 1)
        base = max((c["version"] for c in table.commits() if c["state"].get("applied") == earlier and c["version"] >= oldest), default=None)
        if base is None:
            earlier = []
        taken = hist.snapshot_rows(snapshots.where(F.col(spec.order_col).isin(applied[len(earlier):])), spec)
        opened = hist.with_added_columns(table.read_open(base), spec) if base else None
        if applied[len(earlier):] != [since]:
            rows = hist.history_from_rows(taken if opened is None else taken.unionByName(opened.select(taken.columns)), spec)
        else:
            rows = hist.initial_load(taken, spec) if opened is None else hist.apply_snapshot(opened, taken, spec)
        version = (table.current_version() or 0) + 1
        written, closed = table.write_history_version(rows, version, base or 0)
        if on_stage:
            on_stage("written", since, version)
        table.commit(version, since, written, {"applied": applied, "withdrawn": withdrawn, "closed": closed, "batch": batch,
                                               "added": dict(spec.added), "oldest": oldest})
        if on_stage:
            on_stage("committed", since, version)

    def run(self, snapshots: DataFrame, on_stage: StageHook | None = None) -> None:
        """Apply every pending extract of ``snapshots`` (bronze rows of any number of extracts)."""
        for extract_id in self.pending_extracts(snapshots):
            self.apply_extract(snapshots, extract_id, on_stage)

    def current(self) -> DataFrame | None:
        return self.table.read()


def apply_deliveries(job: HistoryJob, deliveries: Iterable[DataFrame], ingest: IngestSpec) -> None:
    """Apply raw extracts one after the other, each with its columns in any order and perhaps with new ones."""
    declared = raw_schema(ingest.source).names
    for raw in deliveries:
        job.take_up({f.name: f.dataType.simpleString() for f in raw.schema.fields if f.name not in declared})
        job.run(bronze_table(raw, ingest, None))
