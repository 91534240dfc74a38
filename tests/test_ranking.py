"""Distributed ranking helpers against plain Python on a skewed input spread over many partitions."""

import random

from pyspark.sql import functions as F

from millrace.operators import ranking


def skewed_rows(n=3000, seed=5):
    """Made-up orders: key 1 holds half the rows; times repeat so the id breaks ties."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if i % 2 == 0 else rnd.randint(2, 60)
        rows.append((key, i, rnd.randint(0, 40), round(rnd.uniform(-5, 50), 2)))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "k bigint, id bigint, t int, v double").repartition(7)


def test_chunked_lag_and_running_sum(spark):
    rows = skewed_rows()
    chunked = ranking.range_chunks(frame(spark, rows), ["k", "t", "id"], partitions=16)
    assert chunked.where(F.col("k") == 1).select("_chunk").distinct().count() > 4
    lag = {r["id"]: (r["prev_id"], r["prev_t"]) for r in
           ranking.chunked_lag(chunked, "k", F.col("_chunk"), ["t", "id"], ["id", "t"]).collect()}
    run = {r["id"]: (r["running_v"], r["seq"]) for r in
           ranking.chunked_running_sum(chunked, "k", F.col("_chunk"), ["t", "id"], "v").collect()}
    by_key = {}
    for k, i, t, v in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        by_key.setdefault(k, []).append((i, t, v))
    for k, seq in by_key.items():
        total = 0.0
        for pos, (i, t, v) in enumerate(seq):
            total += v
            assert lag[i] == ((seq[pos - 1][0], seq[pos - 1][1]) if pos else (None, None))
            assert abs(run[i][0] - total) < 1e-6 and run[i][1] == pos + 1


def test_ntile_scores_split_evenly_with_larger_groups_first(spark):
    rows = skewed_rows(1003)
    df = frame(spark, rows).select("id", "v")
    got = {r["id"]: r["q"] for r in ranking.ntile_scores(df, [F.col("v").asc(), F.col("id").asc()], 5, "q").collect()}
    ordered = [i for _, i in sorted((v, i) for _, i, _, v in rows)]
    sizes = [201, 201, 201, 200, 200]
    want, pos = {}, 0
    for group, size in enumerate(sizes, start=1):
        for i in ordered[pos:pos + size]:
            want[i] = group
        pos += size
    assert got == want


def test_top_k_with_ties_per_group(spark):
    rows = [(g, i, float(v)) for g in ("a", "b") for i, v in enumerate([9, 9, 8, 8, 8, 7, 1, 0, 9, 5] * 7)]
    df = spark.createDataFrame(rows, "g string, id bigint, v double")
    got = sorted((r["g"], r["id"], r["rank"]) for r in ranking.top_k_with_ties(df, ["g"], "v", 3, "id", buckets=8).collect())
    want = []
    for g in ("a", "b"):
        vals = [(i, v) for gg, i, v in rows if gg == g]
        for i, v in vals:
            rank = 1 + sum(1 for _, w in vals if w > v)
            if rank <= 3:
                want.append((g, i, rank))
    assert got == sorted(want)


def test_blocked_pair_counts_match_brute_force(spark):
    import itertools
    from collections import Counter

    from millrace.operators.baskets import pair_counts

    rnd = random.Random(9)
    # Made-up baskets: one order holds 300 products, the rest hold 1 to 8.
    baskets = {1: set(range(300))}
    for order in range(2, 400):
        baskets[order] = {rnd.randint(0, 350) for _ in range(rnd.randint(1, 8))}
    rows = [(o, p) for o, items in baskets.items() for p in items]
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    got = {(r["product_a"], r["product_b"]): r["orders"] for r in pair_counts(df, 2, block=16).collect()}
    counts = Counter(pair for items in baskets.values() for pair in itertools.combinations(sorted(items), 2))
    assert got == {pair: n for pair, n in counts.items() if n >= 2}
