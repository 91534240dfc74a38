"""Toxicity scores from subword-bag embeddings and a linear softmax.

A text is read in passages of a few words. A passage is the average of the vectors of all character
n-grams of its words, and a linear softmax turns that average into two class scores; vectors and
softmax are trained together. Misspelt or inflected words share n-grams with the words they come
from and so score like them. A text is as toxic as its most toxic passage, so a single insult counts
however long the text around it is.

Labels are given per text, so training looks for the passages that explain them: the first passes use
every passage of a text, later ones only its currently most toxic one.

NULL and blank texts score the share of toxic texts among all labelled training rows, and so does every
text if all these have the same label; without any the score is 0. In scripts without blanks a passage is
a few characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from millrace.llm.members import rows_with
from millrace.llm.text_arrays import portions

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 16
DIMENSIONS = 8
PASSAGE_WORDS = 3
SAMPLE_TEXTS = 1500
SAMPLE_CHARS = 6000
THRESHOLD = 0.3
SLICE_CHARS = 1 << 18
_MULTIPLIER = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of all texts: their buckets, the passage of each, and each text's first passage.

    An n-gram may begin or end with the blank beside its word but never spans two words. Every text
    has at least one passage.
    """
    texts = [" " + t.lower() + " " for t in texts]
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.concatenate(([0], np.cumsum([*map(len, texts)])))
    blank = (chars <= 32) | (chars == 160)
    chars = np.where(blank, np.uint32(32), chars)
    starts = np.zeros(len(chars), bool)
    starts[1:] = ~blank[1:] & blank[:-1]
    # Chinese, Japanese, Thai, Lao, Burmese and Khmer write no blanks.
    starts |= (chars >= 0xE00) & (chars < 0xA000) & ((chars >= 0x3000) | (chars < 0xF00) | (chars >= 0x1000) & (chars < 0x10A0) | (chars >= 0x1780) & (chars < 0x1800))
    words = np.cumsum(starts)
    before = words[offsets[:-1]]
    counts = np.append(words[offsets[1:-1]], words[-1] if len(words) else 0) - before
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate(([0], np.cumsum(passages)))
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    # The blank before a word belongs to that word.
    word = np.maximum(np.append(words[1:], words[-1:]) - before[text] - 1, 0)
    passage = first[text] + np.minimum(word // PASSAGE_WORDS, passages[text] - 1)

    found, owner = [], []
    grams, inner = chars.copy(), np.ones(len(chars), bool)
    for size in range(2, max(SIZES) + 1):
        grams = grams[:-1] * _MULTIPLIER + chars[size - 1:]
        inner = inner[:-1] if size == 2 else inner[:-1] & ~blank[size - 2:-1]
        if not len(grams):
            break
        if size in SIZES:
            whole = np.flatnonzero(inner)
            found.append(((grams[whole] * _SPREAD) ^ np.uint32(size * 7919)) >> np.uint32(16))
            owner.append(passage[whole])
    if not found:
        return np.zeros(0, np.uint16), np.zeros(0, np.int64), first
    return np.concatenate(found).astype(np.uint16), np.concatenate(owner), first


class ToxicityModel:
    """N-gram vectors and a two-class softmax, reduced for scoring to one number per n-gram bucket."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.weights = rng.normal(0, 0.5, (2, DIMENSIONS)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)
        self.base_rate = 0.0

    def table(self) -> tuple[np.ndarray, float]:
        """What each n-gram adds to a passage's log odds of being toxic, and the log odds without any."""
        return self.vectors @ (self.weights[1] - self.weights[0]), float(self.bias[1] - self.bias[0])

    def fit(self, texts: list[str], labels: np.ndarray, steps: int = 1200, batch: int = 32, rate: float = 0.5,
            seed: int = 5) -> ToxicityModel:
        """Train vectors and softmax jointly by Adagrad on the log loss of each text.

        Small samples are passed over more often, so that any sample gets about ``steps`` updates.
        """
        rng = np.random.default_rng(seed)
        groups = []
        for start in range(0, len(texts), batch):
            grams, owner, first = subwords(texts[start:start + batch])
            order = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[order], np.arange(first[-1] + 1))
            groups.append((grams[order], bounds, first, labels[start:start + batch].astype(np.float32)))
        squares = np.full((BUCKETS, DIMENSIONS), 1e-6, np.float32)
        weight_squares, bias_squares = np.full(DIMENSIONS, 1e-6, np.float32), 1e-6
        passes = max(10, -(-steps // max(1, len(groups))))
        for step in range(passes):
            for g in rng.permutation(len(groups)):
                grams, bounds, first, truth = groups[g]
                table, bias = self.table()
                sums = np.concatenate(([0], np.cumsum(table[grams], dtype=np.float64)))
                odds = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds)) + bias
                if step < passes // 4:
                    used = np.arange(first[-1])
                    owner = np.repeat(np.arange(len(truth)), np.diff(first))
                    share = 1 / np.diff(first)[owner]
                else:
                    used = np.array([a + int(odds[a:b].argmax()) for a, b in zip(first, first[1:])])
                    owner, share = np.arange(len(truth)), np.ones(len(truth))
                error = share * (1 / (1 + np.exp(-odds[used])) - truth[owner]) / len(truth)
                sizes = np.diff(bounds)[used]
                rows = np.concatenate([np.arange(bounds[u], bounds[u + 1]) for u in used]) if len(used) else used
                pull = np.repeat(error / np.maximum(1, sizes), sizes)
                pulls = np.bincount(grams[rows], pull, BUCKETS).astype(np.float32)
                buckets = np.flatnonzero(pulls)
                pulls = pulls[buckets]
                direction = self.weights[1] - self.weights[0]
                weight_step = pulls @ self.vectors[buckets]
                vector_step = pulls[:, None] * direction
                squares[buckets] += vector_step ** 2
                self.vectors[buckets] -= rate * vector_step / np.sqrt(squares[buckets])
                weight_squares += weight_step ** 2
                change = 0.1 * rate * weight_step / np.sqrt(weight_squares)
                self.weights += np.stack([change, -change]) / 2
                bias_squares += float(error.sum()) ** 2
                shift = 0.1 * rate * float(error.sum()) / np.sqrt(bias_squares)
                self.bias += np.array([shift, -shift], np.float32) / 2
        return self


def score_texts(texts: list[str], table: np.ndarray, bias: float, base_rate: float = 0.0) -> np.ndarray:
    """The probability that each text is toxic: that of its most toxic passage, or the base rate without any."""
    grams, owner, first = subwords(texts)
    sums = np.bincount(owner, table[grams], first[-1])
    sizes = np.bincount(owner, minlength=first[-1])
    scores = 1 / (1 + np.exp(-sums / np.maximum(1, sizes) - bias))
    return np.maximum.reduceat(np.where(sizes > 0, scores, base_rate), first[:-1])


def training_sample(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS, key: str = "doc_id",
                    text: str = "text", label: str = "toxic") -> tuple[list[str], np.ndarray, float]:
    """About ``texts`` labelled toxic texts at most and twice as many others, chosen by hash of the key, and the share of toxic ones.

    Texts over ``SAMPLE_CHARS`` are left out of the sample, so its size is bounded.
    """
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("__label"), draw.alias("__draw"))
    short = docs.where(F.length(text).between(1, SAMPLE_CHARS)).select(key, F.col(text).alias("__text"))
    counts = {row["__label"]: row["count"] for row in known.groupBy("__label").count().collect()}
    wanted = F.lit(False)
    for value, count in counts.items():
        share = min(1.0, texts * (1 if value == 1 else 2) / count)
        wanted |= (F.col("__label") == value) & (F.col("__draw") < int(share * (1 << 30)))
    known = known.where(wanted)
    rows = rows_with(short, known.select(key), key).join(known, key).select("__draw", "__label", "__text").collect()
    rows.sort()
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return [row["__text"] for row in rows], np.array([row["__label"] for row in rows]), share


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """A model fitted to a bounded sample of the labelled documents."""
    texts, truth, share = training_sample(docs, labels, key=key, text=text)
    model = ToxicityModel()
    if len(set(truth.tolist())) == 2:
        model.fit(texts, truth)
    else:
        odds = np.clip(share, 1e-9, 1 - 1e-9)
        model.vectors[:], model.bias[1] = 0, np.log(odds / (1 - odds))
    model.base_rate = share
    return model


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from ``threshold`` on), replacing columns of these names."""
    model_parts = (*model.table(), model.base_rate)
    kept = docs.drop("score", "predicted")
    names = kept.columns
    schema = StructType([*kept.schema.fields, StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, names.index(text)):
            scores, group, size = [], [], 0
            for value in batch.column(names.index(text)):
                group.append(value.as_py() or "")
                size += len(group[-1])
                if size > SLICE_CHARS:
                    scores.append(score_texts(group, *model_parts))
                    group, size = [], 0
            if group:
                scores.append(score_texts(group, *model_parts))
            found = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*names, "score"])

    return kept.mapInArrow(run, schema).withColumn("predicted", (F.col("score") >= threshold).cast(IntegerType()))


def learn_and_score(docs: DataFrame, labels: DataFrame, training: Column, key: str = "doc_id") -> DataFrame:
    """Train on the labelled rows where ``training`` holds, and score every row of ``docs``."""
    return score_documents(docs.select(key, "text"), train(docs, labels.where(training), key)).drop("text")
