"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such a bottom-k sketch has a fixed size, two of them merge into the sketch of the joined texts, and
any two estimate how alike their texts are (resemblance), how much of one lies in the other
(containment) and how many distinct shingles a text has. Long texts are sketched part by part and
merged, so a task's memory is bounded whatever the length.

NULL and blank texts have an empty sketch; two empty sketches are alike, an empty and a filled one
are not. Texts of fewer words than a shingle count as one shingle.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from millrace.llm.text_arrays import SLICE_BYTES, shingle_hashes, slices, text_bytes, word_hashes, word_spans

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
SPACE = float(1 << 32)


def merge(*sketches: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of all the texts behind ``sketches`` together."""
    return np.unique(np.concatenate(sketches))[:size]


def sketch_all(texts: pa.Array, words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> list[np.ndarray]:
    """The sketch of every text: ascending distinct 32-bit hashes."""
    data, offsets = text_bytes(texts)
    sketches = []
    for first, last in slices(offsets):
        start, stop = offsets[first], offsets[last]
        if last - first == 1 and stop - start > 2 * SLICE_BYTES:
            sketches.append(sketch_long(data[start:stop], words, size))
            continue
        part, inner = data[start:stop], offsets[first:last + 1] - start
        begin, end, first_word = word_spans(part, inner)
        hashes, runs = shingle_hashes(word_hashes(part, begin, end), first_word, words)
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        sketches += [np.unique(hashes[a:b])[:size] for a, b in zip(runs, runs[1:])]
    return sketches


def sketch_long(data: np.ndarray, words: int, size: int) -> np.ndarray:
    """The sketch of one very long text, merged from parts that share ``words`` - 1 words."""
    sketch, start, length = np.zeros(0, np.uint32), 0, SLICE_BYTES
    while True:
        stop = min(start + length, len(data))
        while stop < len(data) and data[stop] > 32:
            blank = data[stop:stop + SLICE_BYTES] <= 32
            stop += int(blank.argmax()) if blank.any() else len(blank)
        part = data[start:stop]
        begin, end, first = word_spans(part, np.array([0, len(part)]))
        if stop < len(data) and len(begin) < words:
            length *= 2
            continue
        hashes, _ = shingle_hashes(word_hashes(part, begin, end), first, words)
        if start == 0 or len(begin) >= words:
            sketch = merge(sketch, (hashes >> np.uint64(32)).astype(np.uint32), size=size)
        if stop == len(data):
            return sketch
        start = start + int(begin[1 - words]) if words > 1 else stop


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated Jaccard similarity of two texts' shingle sets."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = merge(a, b, size=size)
    shared = np.intersect1d(a, b, assume_unique=True)
    return float(np.isin(union, shared, assume_unique=True).sum() / len(union))


def distinct_shingles(a: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    return float(len(a)) if len(a) < size else (size - 1) * SPACE / (float(a[-1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of the first text's shingles that the second text has too."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size=size), size)
    return min(1.0, shared / distinct_shingles(a, size))


def encode(sketch: np.ndarray) -> str:
    """A sketch as text: base64 of its hashes as little-endian 32-bit integers."""
    return base64.b64encode(sketch.astype("<u4").tobytes()).decode()


def decode(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u4")


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its fingerprint and the estimated number of distinct shingles."""
    schema = StructType([docs.schema[key], StructField("fingerprint", StringType()),
                         StructField("distinct_shingles", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sketch_all(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(encode, found), pa.string()),
                 pa.array(map(distinct_shingles, found), pa.float64())], schema.names)

    return docs.select(key, F.col(text).alias("__text")).mapInArrow(run, schema)


def with_following(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (place, block, key, text) such that each document's successor by ``key`` follows it.

    Keys are cut into as many blocks as there are shuffle partitions, at approximate quantiles. The
    first document of a block also closes the block before it, and the first of all closes the last
    (place 1 marks these extra rows), so one shuffle of the texts brings all neighbours together.
    """
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / blocks for i in range(1, blocks)] or [0.5]
    found = docs.agg(F.min(key).alias("first"), F.percentile_approx(key, steps, 100 * blocks).alias("cuts")).first()
    cuts = sorted({*(found["cuts"] or [])} - {found["first"]})

    def search(low: int, high: int) -> Column:
        """How many cuts lie at or below the key, by binary search."""
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col("key") < cuts[middle], search(low, middle)).otherwise(search(middle + 1, high))

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("block", search(0, len(cuts)))
    before = F.when(F.col("key") == found["first"], F.lit(len(cuts))).otherwise(F.col("block") - 1)
    blocks_of = F.when(F.col("key").isin(found["first"], *cuts), F.array("block", before)).otherwise(F.array("block"))
    return (rows.select("key", "text", F.posexplode(blocks_of).alias("place", "block"))
            .select("place", "block", "key", "text")
            .repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "place", "key"))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare.

    The edited text has the second half (rounded down, in code points) replaced by as many code
    points from the start of the next document by ``key``; the last document takes the first one.
    """
    names = {key: LongType(), "n_chars": LongType(), "edited_sha256": StringType(), "fingerprint": StringType(),
             "edited_fingerprint": StringType(), "near_edited": DoubleType(), "near_next": DoubleType()}
    schema = StructType([StructField(name, kind) for name, kind in names.items()])

    def compare(keys: list[int], texts: list[str], edited: list[str]) -> pa.RecordBatch:
        """Of consecutive documents; ``texts`` holds one more, the successor of the last."""
        own = sketch_all(pa.array(texts, pa.large_string()))
        other = sketch_all(pa.array(edited, pa.large_string()))
        return pa.RecordBatch.from_arrays([
            pa.array(keys, pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8")).hexdigest() for t in edited], pa.string()),
            pa.array([encode(s) for s in own[:-1]], pa.string()), pa.array([encode(s) for s in other], pa.string()),
            pa.array([resemblance(a, b) for a, b in zip(own, other)], pa.float64()),
            pa.array([resemblance(a, b) for a, b in zip(own, own[1:])], pa.float64())], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, edited, size = [], [], [], 0
        for batch in batches:
            for place, row_key, value in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                value = value.as_py()
                if texts:
                    half = len(texts[-1]) // 2
                    edited.append(texts[-1][:len(texts[-1]) - half] + value[:half])
                    size += len(value)
                texts.append(value)
                if place == 0:
                    keys.append(row_key)
                if edited and (place == 1 or size > SLICE_BYTES):
                    yield compare(keys[:len(edited)], texts, edited)
                    keys, texts, edited, size = keys[len(edited):], texts[-1:], [], 0
                if place == 1:
                    keys, texts = [], []

    return with_following(docs, key, text).mapInArrow(run, schema)
