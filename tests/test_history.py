"""SCD2 history: hand-made cases, and three ways of computing it that must agree."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from millrace.operators import history as hist
from millrace.plans.history import HistoryJob
from millrace.sources.warehouse import HistoryTable

SPEC = hist.HistorySpec(entity="people", key="id", tracked=("a", "b"), carried=("updated_at", "extract_id"))
SCHEMA = "id bigint, a string, b string, updated_at timestamp, extract_id int"


def day(n):
    return None if n is None else dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def frame(spark, rows):
    return spark.createDataFrame([(k, a, b, day(t), e) for k, a, b, t, e in rows], SCHEMA)


def incremental(spark, rows):
    out = None
    for e in sorted({r[4] for r in rows}):
        snap = hist.snapshot_rows(frame(spark, [r for r in rows if r[4] == e]), SPEC)
        out = hist.initial_load(snap, SPEC) if out is None else hist.apply_snapshot(out, snap, SPEC)
        out = spark.createDataFrame(out.collect(), out.schema)  # small test input: rebuild to keep plans short
    return out


def one_shot(spark, rows):
    return hist.history_from_snapshots(frame(spark, rows), SPEC)


def brute_force(rows):
    """Apply snapshots one by one in plain Python."""
    import hashlib

    def h(a, b):
        return hashlib.sha256("||".join(v for v in (a, b) if v is not None).encode()).hexdigest()

    versions = []
    for e in sorted({r[4] for r in rows}):
        snap = {}
        for k, a, b, t, _ in {r for r in rows if r[4] == e}:
            snap[k] = (a, b, t)
        for k, (a, b, t) in snap.items():
            open_v = [v for v in versions if v["id"] == k and v["is_current"]]
            if open_v and open_v[0]["scd_hash"] == h(a, b):
                continue
            if open_v:
                open_v[0]["valid_to"], open_v[0]["is_current"] = day(t), False
            versions.append({"id": k, "a": a, "b": b, "updated_at": day(t), "extract_id": e, "scd_hash": h(a, b),
                             "valid_from": day(t), "valid_to": None, "is_current": True})
    cols = list(SPEC.columns)
    return sorted((tuple(v[c] for c in cols) for v in versions), key=repr)


def as_rows(df):
    return sorted((tuple(r) for r in df.select(*SPEC.columns).collect()), key=repr)


values = st.sampled_from(["x", "y", None])
snapshot_rows = st.lists(st.tuples(st.integers(1, 4), values, values, st.one_of(st.none(), st.integers(0, 5)),
                                   st.integers(1, 3)), min_size=1, max_size=12)


def unique_keys(rows):
    """Keep one row per (key, snapshot), as a valid snapshot has."""
    seen, out = set(), []
    for r in rows:
        if (r[0], r[4]) not in seen:
            seen.add((r[0], r[4]))
            out.append(r)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(snapshot_rows)
def test_three_computations_agree(spark, rows):
    rows = unique_keys(rows)
    want = brute_force(rows)
    assert as_rows(incremental(spark, rows)) == want
    assert as_rows(one_shot(spark, rows)) == want


def test_tracked_change_untracked_change_and_return_to_old_value(spark):
    rows = [(1, "gold", "x", 0, 1), (1, "silver", "x", 1, 2), (1, "gold", "x", 2, 3),   # A, B, A: three versions
            (2, "gold", "x", 0, 1), (2, "gold", "x", 5, 2),                                # only the time changes
            (3, "gold", "x", 0, 1)]                                                          # absent later: stays open
    h = {(r["id"], r["extract_id"]): r for r in one_shot(spark, rows).collect()}
    assert sorted(h) == [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1)]
    assert h[(1, 1)]["valid_to"] == day(1) and not h[(1, 1)]["is_current"]
    assert h[(1, 3)]["is_current"] and h[(2, 1)]["is_current"] and h[(3, 1)]["is_current"]


def test_null_positions_hash_alike_by_default(spark):
    rows = [(1, "a", None, 0, 1), (1, None, "a", 1, 2)]
    assert len(one_shot(spark, rows).collect()) == 1


def test_older_or_null_source_time_is_accepted(spark):
    h = {(r["id"], r["extract_id"]): r for r in one_shot(spark, [(1, "a", "x", 5, 1), (1, "b", "x", 2, 2),
                                                                 (2, "a", "x", 5, 1), (2, "b", "x", None, 2)]).collect()}
    assert h[(1, 1)]["valid_to"] == day(2) and h[(1, 1)]["valid_to"] < h[(1, 1)]["valid_from"]
    assert h[(2, 1)]["valid_to"] is None and h[(2, 1)]["is_current"] is False


def test_latest_of_a_keys_rows_in_one_snapshot_counts(spark):
    rows = [(1, "a", "x", 0, 1), (1, "b", "x", 3, 1), (1, "c", "x", None, 1), (None, "d", "x", 9, 1)]
    assert [(r["a"], r["updated_at"]) for r in one_shot(spark, rows).collect()] == [("b", day(3))]
    assert as_rows(incremental(spark, rows)) == as_rows(one_shot(spark, rows))


def test_history_job_commits_per_extract_is_idempotent_and_resumes(spark, tmp_path):
    rows = [(1, "a", "x", 0, 1), (2, "a", "x", 0, 1), (1, "b", "x", 1, 2), (3, "c", "x", 1, 2), (2, "z", "x", 2, 3)]
    snapshots = frame(spark, rows)
    table = HistoryTable(spark, str(tmp_path / "h"))

    class Stop(Exception):
        pass

    def stop(stage, extract_id, version):
        if stage == "written" and extract_id == 2:
            raise Stop()

    with pytest.raises(Stop):
        HistoryJob(table, SPEC).run(snapshots, stop)
    assert HistoryTable(spark, str(tmp_path / "h")).applied_ids() == {1}
    resumed = HistoryTable(spark, str(tmp_path / "h"))
    HistoryJob(resumed, SPEC).run(snapshots)
    assert resumed.applied_ids() == {1, 2, 3}
    first = as_rows(resumed.read())
    assert first == brute_force(rows)
    HistoryJob(resumed, SPEC).run(snapshots)                       # nothing pending: nothing changes
    assert resumed.current_version() == 3 and as_rows(resumed.read()) == first


def test_change_types_and_version_counts(spark):
    rows = [(1, "a", "x", 0, 1), (2, "a", "x", 0, 1), (1, "b", "x", 1, 2), (3, "c", "x", 1, 2), (2, "a", "x", 2, 3)]
    ct = hist.change_types_by_snapshot(frame(spark, rows), SPEC, [1, 2, 3])
    got = sorted((r["extract_id"], r["id"], r["change_type"]) for r in ct.collect())
    assert got == [(1, 1, "new"), (1, 2, "new"), (2, 1, "changed"), (2, 2, "absent"), (2, 3, "new"),
                   (3, 1, "absent"), (3, 2, "unchanged"), (3, 3, "absent")]
    counts = {r["extract_id"]: tuple(r)[2:] for r in hist.version_counts(ct, SPEC).collect()}
    assert counts == {1: (2, 0, 0, 0, 2, 2), 2: (1, 1, 0, 1, 3, 4), 3: (0, 0, 1, 2, 3, 4)}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(snapshot_rows)
def test_history_invariants(spark, rows):
    rows = unique_keys(rows)
    ids = sorted({r[4] for r in rows})
    before = None
    for e in ids:
        snap = hist.snapshot_rows(frame(spark, [r for r in rows if r[4] == e]), SPEC)
        after = hist.initial_load(snap, SPEC) if before is None else hist.apply_snapshot(before, snap, SPEC)
        after = spark.createDataFrame(after.collect(), after.schema)
        versions = after.collect()
        keys = {v["id"] for v in versions}
        assert all(sum(v["is_current"] for v in versions if v["id"] == k) == 1 for k in keys)
        if before is not None:
            closed_before = {tuple(v) for v in before.collect() if not v["is_current"]}
            assert closed_before <= {tuple(v) for v in versions}          # closed rows never change
            again = hist.apply_snapshot(after, snap, SPEC).collect()         # the same snapshot twice
            assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, versions), key=repr)
        for k in keys:
            chain = sorted((v for v in versions if v["id"] == k), key=lambda v: v["extract_id"])
            for older, newer in zip(chain, chain[1:]):
                assert older["valid_to"] == newer["valid_from"] and not older["is_current"]
        before = after
