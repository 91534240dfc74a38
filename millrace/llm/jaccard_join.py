"""Near-duplicate join on word n-grams with a MinHash LSH forest and exact verification.

Every distinct set of word shingles gets one MinHash signature per tree. A tree is the sorted list
of its signatures, so texts that share a long prefix stand side by side. Each text meets its
neighbours in every tree, from full signatures down to the prefix length at which the forest
reaches the target recall for pairs at the threshold. Neighbours number two per tree at most, and
sorting splits a group of any size over many tasks.

Two texts that are similar need not be neighbours: in a large group of edits of one text, others stand
between them. So neighbours that are only loosely alike already form a group, and within a group every
text is compared with every other on their whole shingle sets. Groups are small parts of a table; a large
one is cut into chunks, and each task compares two of them. What leaves a task is a row per text, never
a row per pair.

The forest only makes groups; it may leave two similar texts in different ones. An exact search by rare shingles
finds every such pair, see :mod:`millrace.llm.rare_shingles`.

Texts with equal shingle sets are one class from the start and are compared only once. Texts linked
directly or through others form a class. NULL texts and texts without words are alone. A row is known by
two hashes of its values, so keys may repeat or be NULL and the texts are never stored again as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from millrace.llm.members import join_few, rows_with, rows_without
from millrace.llm.rare_shingles import pairs_across_groups
from millrace.llm.text_arrays import mix, set_digest, shingle_sets
from millrace.operators.graph import components_of_links
from millrace.session import scratch_folder

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Two edits of one text, each at the threshold to it, are still at 0.6 to each other.
LOOSE = 0.5
# Texts and bytes of text of which a task takes two chunks at a time, and shingles counted at once.
CHUNK_TEXTS, CHUNK_BYTES, COLUMNS = 1000, 1 << 23, 4096
RECALL = 0.99999
TREES = 24
DEPTH = 6
ROW = "__row"
_SEEDS = np.random.default_rng(23).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix that pairs at ``threshold`` share in some tree with probability ``recall``."""
    for length in range(depth, 1, -1):
        if 1 - (1 - threshold ** length) ** trees >= recall:
            return length
    return 1


def signature(shingles: np.ndarray) -> bytes:
    """The MinHash values of a shingle set, ``DEPTH`` big-endian 32-bit integers for each tree."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        part = shingles[start:start + 2048, None] * _SEEDS
        np.minimum(least, (part ^ (part >> np.uint64(31))).min(axis=0), out=least)
    return (mix(least) >> np.uint64(32)).astype(">u4").tobytes()


def with_row_hashes(docs: DataFrame) -> DataFrame:
    """``docs`` with two hashes of each row's values, which only equal rows share."""
    return docs.withColumn(ROW, F.struct(F.xxhash64(*docs.columns).alias("a"), F.xxhash64(F.lit(1), *docs.columns).alias("b")))


def sign(rows: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Per row (row, key, content, forest): a digest of its shingle set and its signatures (NULL without words)."""
    schema = StructType([StructField("row", rows.schema[ROW].dataType), StructField("key", LongType()),
                         StructField("content", BinaryType()), StructField("forest", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, forest, known = [], [], {}
            for shingles in shingle_sets(batch.column(2), words):
                if not len(shingles):
                    content.append(None)
                    forest.append(None)
                    continue
                digest = set_digest(shingles)
                if digest not in known:
                    known[digest] = signature(shingles)
                content.append(digest)
                forest.append(known[digest])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(content, pa.binary()), pa.array(forest, pa.binary())], schema.names)

    return (rows.select(F.col(ROW).alias("row"), F.col(key).cast("bigint").alias("key"), F.lower(text).alias("text"))
            .mapInArrow(run, schema))


def meetings(classes: DataFrame, length: int, folder: str) -> DataFrame:
    """Pairs (a, b) of classes that stand side by side in a tree and share ``length`` signature values."""
    spark = classes.sparkSession
    width = 4 * DEPTH
    trees = classes.select("doc", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.substring("forest", t * width + 1, F.lit(width)))).alias("tree", "branch"))
    schema = StructType([StructField("a", LongType()), StructField("b", LongType()), StructField("tree", IntegerType()),
                         StructField("branch", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbours within a partition; its first and last rows come out too, to be joined to other partitions'."""
        last = None
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            tree = batch.column(1).to_numpy(zero_copy_only=False)
            branch = batch.column(2).to_pylist()
            ends = [] if last else [(int(docs[0]), None, int(tree[0]), branch[0])] if len(docs) else []
            if last and len(docs) and last[1] == tree[0] and last[2][:4 * length] == branch[0][:4 * length]:
                ends.append((last[0], int(docs[0]), None, None))
            start = [b[:4 * length] for b in branch]
            ends += [(int(docs[i]), int(docs[i + 1]), None, None) for i in range(len(docs) - 1)
                     if start[i] == start[i + 1] and tree[i] == tree[i + 1]]
            if len(docs):
                last = (int(docs[-1]), int(tree[-1]), branch[-1])
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in ends], pa.schema(
                [("a", pa.int64()), ("b", pa.int64()), ("tree", pa.int32()), ("branch", pa.binary())]))
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([last[0]], pa.int64()), pa.array([None], pa.int64()),
                                              pa.array([last[1]], pa.int32()), pa.array([last[2]], pa.binary())], schema.names)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (trees.select("doc", "tree", "branch").repartitionByRange(parts, "tree", "branch", "doc")
     .sortWithinPartitions("tree", "branch", "doc").mapInArrow(run, schema).write.parquet(f"{folder}/meetings"))
    found = spark.read.parquet(f"{folder}/meetings")
    # Two rows per partition at most: where one partition ends and the next begins.
    ends = sorted({(r["tree"], bytes(r["branch"]), r["a"]) for r in found.where("b is null").collect()})
    across = [(x[2], y[2]) for x, y in zip(ends, ends[1:]) if x[0] == y[0] and x[1][:4 * length] == y[1][:4 * length]]
    pairs = found.where("b is not null").select("a", "b")
    if across:
        pairs = pairs.union(spark.createDataFrame(across, "a bigint, b bigint"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def verify(pairs: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """The pairs whose whole shingle sets have a Jaccard similarity of at least ``threshold``.

    ``texts`` holds (doc, text) of every document in ``pairs``, in lower case; repeated rows count once.
    """
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc"))
    both = sides.join(texts, "doc").select("a", "b", "doc", "text")
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            links = []
            ids = zip(*[column.to_pylist() for column in batch.columns[:3]])
            for (*pair, doc), shingles in zip(ids, shingle_sets(batch.column(3), words)):
                if waiting is None or waiting[0] != pair:
                    waiting = pair, doc, shingles
                    continue
                if doc == waiting[1] or waiting[2] is None:
                    continue
                shared = len(np.intersect1d(waiting[2], shingles, assume_unique=True))
                if shared >= threshold * (len(waiting[2]) + len(shingles) - shared):
                    links.append(pair)
                waiting = pair, doc, None
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in links], pa.int64()),
                                              pa.array([p[1] for p in links], pa.int64())], ["a", "b"])

    return both.repartition(parts, "a", "b").sortWithinPartitions("a", "b", "doc").mapInArrow(run, "a bigint, b bigint")


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two of ``sets`` have in common."""
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = count > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), COLUMNS):
        first, last = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, int(common.sum()) - start)), np.float32)
        part[row[first:last], column[first:last] - start] = 1
        shared += part @ part.T
    return shared


def compare_groups(groups: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """Per text and task (doc, root, near): compares every two texts of a group.

    ``groups`` holds (doc, component, copies) and ``texts`` (doc, text). ``near`` counts the copies of all
    similar texts that the task saw; ``root`` is one of those that similar texts link to ``doc``, the same for all of them.
    """
    sizes = groups.join(texts, "doc").groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / CHUNK_TEXTS), F.ceil(F.sum(F.octet_length("text")) / CHUNK_BYTES)).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("doc"), F.col("chunks")).cast("int")
    # The texts come last, so that those of a large group are never in one task.
    dealt = (groups.join(sizes, "component").join(texts, "doc").withColumn("chunk", chunk)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("component", F.least("chunk", "other").alias("one"), F.greatest("chunk", "other").alias("two"), "chunk", "doc",
                     "copies", "text"))

    def run(table: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table["text"].combine_chunks(), words))
        size = np.array([len(s) for s in sets], np.float32)
        shared = shared_shingles(sets)
        similar = shared >= threshold * (size[:, None] + size - shared)
        chunk = table["chunk"].to_numpy()
        if table["one"][0] != table["two"][0]:
            similar &= chunk[:, None] != chunk
        np.fill_diagonal(similar, False)
        root, before = np.arange(len(sets)), None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(similar, root, len(sets)).min(axis=1))
            root = root[root]
        doc = table["doc"].to_numpy()
        return pa.table({"doc": doc, "root": doc[root], "near": similar @ table["copies"].to_numpy()})

    return dealt.groupBy("component", "one", "two").applyInArrow(run, "doc bigint, root bigint, near bigint")


def store_texts(rows: DataFrame, classes: DataFrame, pairs: DataFrame, text: str, path: str) -> DataFrame:
    """(doc, text) of every class in ``pairs``, in lower case, stored at ``path``."""
    met = classes.select("doc", F.col("first.row").alias(ROW)).join(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "doc")
    # Equal rows share their hashes; one of them is enough.
    (join_few(rows.select(ROW, F.lower(text).alias("text")), met, ROW).dropDuplicates([ROW]).select("doc", "text")
     .write.parquet(path))
    return rows.sparkSession.read.parquet(path)


def links_across_groups(rows: DataFrame, classes: DataFrame, groups: DataFrame, folder: str, text: str, words: int,
                        threshold: float) -> DataFrame:
    """Rows as of :func:`compare_groups` for all similar texts that are in different groups."""
    spark = rows.sparkSession
    members = classes.join(groups, "doc", "left").select("content", "doc", F.coalesce("component", "doc").alias("group"))
    pairs_across_groups(rows.select(F.lower(text).alias("text")), members, folder, words, threshold).write.parquet(f"{folder}/unlike_groups")
    pairs = spark.read.parquet(f"{folder}/unlike_groups")
    texts = store_texts(rows, classes, pairs, text, f"{folder}/texts_across")
    verify(pairs, texts, words, threshold).write.parquet(f"{folder}/links_across")
    links = spark.read.parquet(f"{folder}/links_across")
    both = links.union(links.select("b", "a")).toDF("doc", "root")
    return both.join(classes.select(F.col("doc").alias("root"), F.col("copies").alias("near")), "root").select("doc", "root", "near")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Per document: class_id (the smallest key of its class), copies and links.

    ``copies`` counts the documents with the same shingle set, itself included. ``links`` counts all
    other documents that are similar to it, its copies included. No link is missed at any ``recall``, the share of
    similar pairs that stand side by side in the forest: a lower one leaves more to the exact search.
    """
    folder = scratch_folder(docs.sparkSession, "near-duplicates")
    rows = with_row_hashes(docs.select(key, text))
    return classify(rows, folder, key, text, words, threshold, recall).select(F.col("key").alias(key), "class_id", "copies", "links")


def classify(rows: DataFrame, folder: str, key: str, text: str, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD,
             recall: float = RECALL) -> DataFrame:
    """``near_duplicates`` of hashed rows, with each row's hashes and those of the row that stands for its class."""
    spark = rows.sparkSession
    sign(rows, key, text, words).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    (signed.where("content is not null").groupBy("content")
     .agg(F.min(F.struct(F.isnull("key").alias("missing"), "key", "row")).alias("first"), F.count(F.lit(1)).alias("copies"),
          F.first("forest").alias("forest"))
     .withColumn("doc", F.monotonically_increasing_id()).write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")
    meetings(classes, prefix_length(threshold, recall), folder).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    # Texts of the few documents that meet another one are stored once for both comparisons.
    texts = store_texts(rows, classes, pairs, text, f"{folder}/texts")
    verify(pairs, texts, words, min(LOOSE, threshold)).write.parquet(f"{folder}/loose")
    groups = components_of_links(spark.read.parquet(f"{folder}/loose"), "a", "b").withColumnRenamed("node", "doc")
    (compare_groups(groups.join(classes.select("doc", "copies"), "doc"), texts, words, threshold)
     .where("near > 0").write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links").union(links_across_groups(rows, classes, groups, folder, text, words, threshold))

    degree = links.groupBy("doc").agg(F.sum("near").alias("near"))
    component = components_of_links(links, "doc", "root").withColumnRenamed("node", "doc")
    known = classes.select("content", "doc", "first", "copies").join(degree, "doc", "left").join(component, "doc", "left")
    firsts = known.where("component is not null").groupBy("component").agg(F.min("first").alias("first_of_all"))
    # Only classes of several documents need the join by content; the others stand for themselves.
    shared = (known.where("copies > 1 or near is not null").join(firsts, "component", "left")
              .select("content", F.coalesce("first_of_all", "first").alias("first"), "copies", "near"))
    return signed.select("row", "key", "content").join(shared, "content", "left").select(
        F.col("row").alias(ROW), "key", F.when(F.isnull("first"), F.col("key")).otherwise(F.col("first.key")).alias("class_id"),
        F.coalesce("first.row", "row").alias("kept"), F.coalesce("copies", F.lit(1)).alias("copies"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("near", F.lit(0))).alias("links"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of every class, one with the smallest key."""
    spark = docs.sparkSession
    folder = scratch_folder(spark, "surplus-documents")
    rows = with_row_hashes(docs)
    classify(rows, folder, key, text).select(ROW, "kept", "copies").write.parquet(f"{folder}/kept")
    known = spark.read.parquet(f"{folder}/kept")
    left = rows_without(rows, known.where(F.col("kept") != F.col(ROW)).select(ROW).distinct(), ROW)
    # Equal rows share their hashes, so a kept row that the table repeats is still there each time.
    repeated = known.where((F.col("kept") == F.col(ROW)) & (F.col("copies") > 1)).groupBy(ROW).count().where("count > 1").select(ROW)
    if not repeated.isEmpty():
        left = rows_without(left, repeated, ROW).union(rows_with(left, repeated, ROW).dropDuplicates([ROW]))
    return left.drop(ROW)
