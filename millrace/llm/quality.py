"""Text quality scores learned from preferences between documents.

Every labelled good text is preferred to labelled bad ones. A linear score is fitted to such pairs by the
logistic loss on the difference of their features (the Bradley-Terry model), so only the order of the
texts matters while learning. The cut between good and bad is then a quantile of the training scores: the
share of bad texts among all labelled ones. It lies at 0.5 of the returned scores.

The features describe a whole text: the mix of characters and words, how words begin and end, and how much
is repeated. They are shares and averages, so long and short texts compare. All labelled texts take part:
they are dealt to groups, each group learns from its own pairs, and the score uses the mean of what they
learned. NULL and blank texts have the features of no words and are treated like any other; without both
good and bad labelled texts every score is the share of good ones (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from millrace.llm.text_arrays import portions, slices, text_bytes, word_hashes, word_spans
from millrace.session import scratch_folder

# Labelled texts of a group, about, and how many good and bad ones it should have at least.
GROUP_TEXTS, LEAST_TEXTS = 4500, 100
PAIRS = 40_000
THRESHOLD = 0.5
BLOCK_WORDS = 64
# Kinds of bytes: lower-case letters, capitals, digits, sentence marks, other ASCII marks, blanks, line ends, beyond ASCII.
_KINDS = np.full(256, 4)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[[33, 44, 46, 58, 59, 63]] = 0, 1, 2, 3
_KINDS[:33], _KINDS[10], _KINDS[128:] = 5, 6, 7
LETTERS = (0, 7)


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each text's range."""
    sums = np.concatenate((np.zeros(1), np.cumsum(values, dtype=np.float64)))
    return sums[first[1:]] - sums[first[:-1]]


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features per text."""
    kinds = _KINDS[data]
    size = np.maximum(1, np.diff(offsets))
    found = [_per_text(kinds == kind, offsets) / size for kind in range(8)]
    begin, end, first = word_spans(data, offsets)
    counts = np.diff(first)
    words = np.maximum(1, counts)
    hashes = word_hashes(data, begin, end)
    text = np.repeat(np.arange(len(counts)), counts)
    lengths = end - begin
    found += [_per_text(lengths, first) / words, np.sqrt(_per_text(lengths.astype(float) ** 2, first) / words)]
    if len(begin):
        opening, closing = kinds[begin], kinds[end - 1]
        same = np.zeros(len(begin), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        # Different words within blocks of equal size, so that long texts don't seem repetitive.
        block = (np.arange(len(begin)) - first[text]) // BLOCK_WORDS
        place = np.lexsort((hashes, block, text))
        new = np.ones(len(begin), bool)
        new[1:] = (hashes[place][1:] != hashes[place][:-1]) | (block[place][1:] != block[place][:-1]) | (text[place][1:] != text[place][:-1])
        # Words that the text holds more than once, whatever their distance.
        place = np.lexsort((hashes, text))
        first_time = np.ones(len(begin), bool)
        first_time[1:] = (hashes[place][1:] != hashes[place][:-1]) | (text[place][1:] != text[place][:-1])
        marks = [~np.isin(opening, LETTERS) & (opening != 1), closing == 3, closing == 4, (closing == 1) & (lengths > 1), lengths == 1, same]
        found += [_per_text(mark, first) / words for mark in marks]
        found += [_per_text(new, first) / words, _per_text(first_time, first) / words ** 0.8]
    else:
        found += [np.zeros(len(counts))] * 8
    found.append(np.log1p(counts))
    return np.column_stack(found)


def features_of(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    parts = [features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in slices(offsets)]
    return np.concatenate(parts) if parts else np.zeros((0, 19))


class QualityModel:
    """A linear score of features, fitted to preferences."""

    def __init__(self) -> None:
        self.mean = self.scale = self.weights = np.zeros(0)
        self.cut, self.constant = 0.0, 0.5

    def expand(self, rows: np.ndarray) -> np.ndarray:
        """Standardised features and their squares, so that a middling value can be the best one."""
        plain = np.clip((rows - self.mean) / self.scale, -6, 6)
        return np.hstack([plain, plain ** 2])

    def learn(self, rows: np.ndarray, labels: np.ndarray, pairs: int = PAIRS, steps: int = 400, rate: float = 0.1,
              seed: int = 3) -> np.ndarray:
        """Weights learned from ``pairs`` pairs of a good and a bad text, in which every text takes part."""
        rng = np.random.default_rng(seed)
        wide = self.expand(rows)
        good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
        pairs = max(pairs, len(rows))
        better, worse = (rng.permutation(np.resize(rng.permutation(side), pairs)) for side in (good, bad))
        gaps = wide[better] - wide[worse]
        weights, speed, square = np.zeros(wide.shape[1]), np.zeros(wide.shape[1]), np.zeros(wide.shape[1])
        for step in range(1, steps + 1):
            # The loss of a pair is log(1 + exp(-gap)); Adam takes its gradient with a small pull towards zero.
            miss = 1 / (1 + np.exp(np.clip(gaps @ weights, -50, 50)))
            pull = -(miss @ gaps) / pairs + 1e-3 * weights
            speed, square = 0.9 * speed + 0.1 * pull, 0.99 * square + 0.01 * pull ** 2
            weights -= rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return weights

    def fit(self, rows: np.ndarray, labels: np.ndarray, good_share: float) -> QualityModel:
        """Learn from texts that fit into memory."""
        self.constant = good_share
        if len(set(labels.tolist())) < 2:
            return self
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        self.weights = self.learn(rows, labels)
        scores = np.sort(self.expand(rows) @ self.weights)
        at = min(max(round((1 - good_share) * len(rows)), 1), len(rows) - 1)
        self.cut = float(scores[at - 1] + scores[at]) / 2
        return self

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1, higher for texts more likely to be preferred."""
        if not len(self.weights):
            return np.full(len(rows), self.constant)
        return 1 / (1 + np.exp(np.clip(self.cut - self.expand(rows) @ self.weights, -50, 50)))


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``features`` in place of the text."""
    kept = [name for name in docs.columns if name != text]
    rows = docs.select(*kept, text)
    schema = StructType([*rows.schema.fields[:-1], StructField("features", ArrayType(DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, len(kept)):
            found = features_of(batch.column(len(kept)))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(ends, found.ravel())], [*kept, "features"])

    return rows.mapInArrow(run, schema)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def with_scores(rows: DataFrame, score: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``rows`` with ``score`` of their features in place of these."""
    kept = [name for name in rows.columns if name != "features"]
    rows = rows.select(*kept, "features")
    schema = StructType([*rows.schema.fields[:-1], StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score(_matrix(batch.column(len(kept)))), pa.float64())],
                                                 [*kept, "score"])

    return rows.mapInArrow(run, schema)


def train(known: DataFrame) -> QualityModel:
    """A model fitted to all of ``known``, a stored table (key, label, features) with labels 0 and 1."""
    model = QualityModel()
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    total = sum(counts.values())
    if total:
        model.constant = counts.get(1, 0) / total
    if len(counts) < 2:
        return model
    size = len(known.select("features").first()[0])
    places = [F.col("features")[i] for i in range(size)]
    # Sums depend a little on the order of the rows; rounding makes results repeatable.
    found = np.round(known.agg(*map(F.avg, places), *map(F.stddev_pop, places)).first(), 9)
    model.mean, model.scale = found[:size], found[size:] + 1e-3

    # Labels that few texts have are dealt to several groups, so that every group can learn.
    groups = -(-total // GROUP_TEXTS)
    copies = {label: min(groups, -(-LEAST_TEXTS * groups // count)) for label, count in counts.items()}
    dealt = known.select("label", "features", F.explode(F.sequence(
        F.lit(0), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0]) - 1)).alias("copy"), F.xxhash64("key", "features").alias("hash"))

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        rows, labels = _matrix(table["features"].chunk(0)), table["label"].to_numpy()
        order = np.lexsort((*rows.T, labels))
        both = len(set(labels.tolist())) == 2
        return pa.table({"weights": pa.array([model.learn(rows[order], labels[order]).tolist()] if both else [], pa.list_(pa.float64()))})

    learned = dealt.groupBy(F.pmod(F.col("hash") + F.col("copy"), F.lit(groups)).alias("group")).applyInArrow(run, "weights array<double>")
    model.weights = np.round(learned.agg(*[F.avg(F.col("weights")[i]) for i in range(2 * size)]).first(), 9)
    scores = with_scores(known.select("features"), lambda rows: model.expand(rows) @ model.weights)
    last_bad = scores.agg(F.percentile_approx("score", max(0.0, counts[0] / total - 1e-9), 100_000)).first()[0]
    first_good = scores.where(F.col("score") > last_bad).agg(F.min("score")).first()[0]
    model.cut = last_bad if first_good is None else (last_bad + first_good) / 2
    return model


def learn_and_score(docs: DataFrame, labels: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
                    label: str = "quality", threshold: float = THRESHOLD) -> DataFrame:
    """Train on the labelled rows where ``training`` holds, and score every row of ``docs``.

    Returns the key, score (0 to 1) and predicted (1 from ``threshold`` on).
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "text-quality")
    with_features(docs.select(key, text), text).write.parquet(f"{folder}/features")
    rows = spark.read.parquet(f"{folder}/features")
    wanted = labels.where(training & F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    rows.join(wanted, key).select(F.col(key).alias("key"), "label", "features").write.parquet(f"{folder}/labelled")
    model = train(spark.read.parquet(f"{folder}/labelled"))
    return with_scores(rows, model.score).withColumn("predicted", (F.col("score") >= threshold).cast(IntegerType()))
