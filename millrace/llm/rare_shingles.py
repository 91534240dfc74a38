"""Pairs of texts that may be similar, found without a miss by the rare shingles they share.

Of two shingle sets with a Jaccard similarity of at least ``t``, each has at least ``t`` of its own shingles
in common with the other. So in any order that holds for all shingles, the first ``n - ceil(t * n) + k`` of a
set of ``n`` include ``k`` that are also among the first of the other set. Here the rarest come first, which hardly
any other text has. Unrelated texts often have one rare shingle in common, in a passage that both quote, but
seldom ``SHARED`` of them. How often a shingle occurs is counted in slots that several shingles may share: that
decides only which shingles are looked up, never whether a pair is found.

Pairs whose sizes or shingle parities rule out the similarity are dropped before any text is read. Each shingle flips
one of ``BITS`` bits of its set, so two sets differ in at least as many shingles as bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.members import join_few
from millrace.llm.text_arrays import set_digest, shingle_runs, shingle_sets

# Counts are added up in pieces, so that no task holds those of all partitions.
SLOTS, PIECES, BITS = 1 << 22, 256, 2048
# Rare shingles that two similar sets must have in common, or all that the similarity asks for if these are fewer.
SHARED = 8


def slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many shingles of ``texts`` (one column) fall into each slot, at most 255 from each task; a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for hashes, _ in shingle_runs(batch.column(0), words):
                np.add.at(counts, slot(hashes), np.uint32(1))
        counts = np.minimum(counts, 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()),
                                          pa.array([part.tobytes() for part in np.split(counts, PIECES)], pa.binary())], ["piece", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(SLOTS // PIECES, np.uint32)
        for part in parts["counts"]:
            total += np.frombuffer(part.as_py(), np.uint8)
        return pa.table({"piece": parts["piece"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "piece int, counts binary"
    pieces = texts.mapInArrow(count, schema).groupBy("piece").applyInArrow(add, schema).collect()
    return np.frombuffer(b"".join(bytes(r["counts"]) for r in sorted(pieces, key=lambda r: r["piece"])) or bytes(4 * SLOTS), np.uint32)


def least_common(size: int, threshold: float) -> int:
    """The fewest shingles that a set of ``size`` has in common with a set as similar as ``threshold``."""
    return max(math.ceil(threshold * size - 1e-6), 1)


def rarest_shingles(texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """Per shingle set (content, size, needed, parity, rarest): what finds and rules out similar sets.

    A similar set has at least ``needed`` of the ``rarest`` among its own. ``texts`` has one column in lower case.
    A set that several partitions hold comes once from each.
    """
    counts = shingle_counts(texts, words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            found = []
            for shingles in shingle_sets(batch.column(0), words):
                content = set_digest(shingles)
                if not len(shingles) or content in seen:
                    continue
                seen.add(content)
                common = least_common(len(shingles), threshold)
                needed = min(common, SHARED)
                first = len(shingles) - common + needed
                # The sort is stable, so shingles of one slot stay in ascending order.
                rarest = shingles[np.argsort(counts[slot(shingles)], kind="stable")[:first]]
                odd = np.bincount((shingles % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
                found.append((content, len(shingles), needed, np.packbits(odd.astype(bool)).view(np.int64), rarest.view(np.int64)))
            columns = list(zip(*found)) or [[]] * 5
            kinds = pa.binary(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds)],
                                             ["content", "size", "needed", "parity", "rarest"])

    return texts.mapInArrow(run, "content binary, size int, needed int, parity array<bigint>, rarest array<bigint>")


def pairs_across_groups(texts: DataFrame, members: DataFrame, folder: str, words: int, threshold: float) -> DataFrame:
    """Pairs (a, b) of sets in different groups, among them all with a similarity of at least ``threshold``.

    ``members`` holds (content, doc, group) of every set. Sets of one group are never paired, however many
    share a shingle.
    """
    spark = texts.sparkSession
    rarest_shingles(texts, words, threshold).write.parquet(f"{folder}/rarest")
    known = spark.read.parquet(f"{folder}/rarest").withColumn("set", F.xxhash64("content"))
    of_shingle = Window.partitionBy("shingle")
    (known.select("set", F.explode("rarest").alias("shingle"))
     .withColumns({"least": F.min("set").over(of_shingle), "greatest": F.max("set").over(of_shingle)})
     .where("least != greatest").select("shingle", "set").distinct().write.parquet(f"{folder}/shared"))
    sets = known.select("set", "size", "needed").distinct()
    placed = (spark.read.parquet(f"{folder}/shared").join(members.select(F.xxhash64("content").alias("set"), "doc", "group").join(sets, "set"), "set")
              .select("shingle", "group", "doc", "size", "needed"))
    # Groups meet first, so that a shingle of a large group costs as much as the group has texts.
    places = placed.select("shingle", "group").distinct()
    across = (places.withColumnRenamed("group", "one").join(places.withColumnRenamed("group", "other"), "shingle").where("one < other"))
    one, other = (placed.select("shingle", F.col("group").alias(group), F.struct("doc", "size", "needed").alias(side))
                  for group, side in (("one", "x"), ("other", "y")))
    alike = F.least("x.size", "y.size") >= threshold * F.greatest("x.size", "y.size") - 1e-6
    (across.join(one, ["shingle", "one"]).join(other, ["shingle", "other"]).where(alike)
     .groupBy(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b"))
     .agg(F.count(F.lit(1)).alias("found"), F.max(F.greatest("x.needed", "y.needed")).alias("needed"))
     .where("found >= needed").select("a", "b").write.parquet(f"{folder}/across"))
    pairs = spark.read.parquet(f"{folder}/across")
    met = members.join(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "doc").select("content", "doc")
    facts = join_few(known, met, "content").dropDuplicates(["doc"])
    for side in ("a", "b"):
        pairs = pairs.join(facts.select(F.col("doc").alias(side), F.col("size").alias(f"size_{side}"), F.col("parity").alias(f"parity_{side}")), side)
    bits = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    size = F.col("size_a") + F.col("size_b")
    return pairs.where(bits <= size * (1 - threshold) / (1 + threshold) + 1e-6).select("a", "b")
