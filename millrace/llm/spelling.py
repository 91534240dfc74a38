"""Groups of spelling variants: words that differ by one letter, found along a trie of all words.

The words form a trie. A node is known by the hash of the letters that lead to it, and an edge spans
several letters, so that long words take few levels. A search state is (word, position, node): the word
has been read up to the position and has led to the node with one letter inserted or replaced. Its own
path without an edit is known beforehand, so the first level joins every position of every word with the
edges that leave its node by another letter. Each further level joins the states that are left with edges
twice as wide, and states that end with a word are neighbours. Deletions are the insertions seen from the
other word. A state meets one edge per letter of the alphabet at most, however common the letters around
it, so work grows with the letters of the distinct words and never with pairs of words.

NULL texts hold no words. Words are counted over all texts before any comparison.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.text_arrays import mix
from millrace.session import scratch_folder

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 7
MIN_COUNT = 2
FIRST_WIDTH = 8
# A word is taken for a variant of a near one that occurs this many times as often.
DOMINANCE = 10
PART_LETTERS = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_NODE, _LABEL = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def count_words(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): how often each word occurs in all texts; only A to Z are put in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.filter(F.regexp_extract_all(lower, F.lit(WORD_PATTERN), F.lit(0)),
                                           lambda w: F.length(w) >= min_length)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(count, base, np.uint64))))


class Letters:
    """Some words as one array of letters, with a hash for any stretch of a word."""

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        self.starts = np.concatenate(([0], self.ends[:-1])).astype(np.int64)
        longest = int((self.ends - self.starts).max()) if words else 0
        place = np.arange(len(self.letters)) - np.repeat(self.starts, self.ends - self.starts)
        codes = mix(self.letters.astype(np.uint64) * _LABEL + _NODE)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, longest)[place], dtype=np.uint64)))
        self.back = _powers(_INVERSE, longest + 1)

    def nodes(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The trie node that the letters of each word before ``at`` lead to."""
        return mix(self.sums[at] - self.sums[self.starts[word]])

    def keys(self, word: np.ndarray, node: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A join key of ``node`` and the next ``width`` letters from ``start``, where they end, and whether the word ends first."""
        stop = np.minimum(start + width, self.ends[word])
        label = (self.sums[stop] - self.sums[start]) * self.back[start - self.starts[word]]
        return mix(node * _NODE + mix(label) + (stop - start).astype(np.uint64)), stop, stop - start < width


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with about ``PART_LETTERS`` letters of text in their first column at a time."""
    for batch in batches:
        first, size = 0, 0
        for row, length in enumerate(pc.utf8_length(batch.column(0)).to_pylist()):
            size += length
            if size >= PART_LETTERS:
                yield batch.slice(first, row + 1 - first)
                first, size = row + 1, 0
        if first < batch.num_rows:
            yield batch.slice(first)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def with_nodes(words: DataFrame) -> DataFrame:
    """``words`` with ``node``, the trie node at the end of each word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            letters = Letters(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, _signed(letters.nodes(np.arange(batch.num_rows), letters.ends))],
                                             ["word", "n", "node"])

    return words.select("word", "n").mapInArrow(run, "word string, n bigint, node bigint")


def edges(words: DataFrame, width: int, edited: bool) -> DataFrame:
    """Trie edges (key, letter, child, ends) from every position of every word.

    ``child`` is the node behind ``width`` letters, or the word's last one, which ``ends`` tells. Of an
    ``edited`` edge one more letter stands before these and is not part of the key.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            letters = Letters(batch.column(0).to_pylist())
            lengths = letters.ends - letters.starts + (0 if edited else 1)
            word = np.repeat(np.arange(batch.num_rows), lengths)
            at = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + letters.starts[word]
            key, stop, ends = letters.keys(word, letters.nodes(word, at), at + 1 if edited else at, width)
            letter = letters.letters[at] if edited else np.zeros(len(at), np.uint32)
            yield pa.RecordBatch.from_arrays([_signed(key), pa.array(letter.astype(np.int32)), _signed(letters.nodes(word, stop)),
                                              pa.array(ends)], ["key", "letter", "child", "ends"])

    return words.select("word").mapInArrow(run, "key bigint, letter int, child bigint, ends boolean").distinct()


def first_states(words: DataFrame, width: int) -> DataFrame:
    """States (key, letter, id, position) that take a replaced or an inserted letter at each position of each word.

    ``letter`` is the word's own next one, which the edge must not repeat, so each pair of words has one
    place of difference. ``position`` is where the word goes on behind the key's letters.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            letters = Letters(batch.column(0).to_pylist())
            last = letters.nodes(np.arange(batch.num_rows), letters.ends)
            for inserted in (0, 1):
                lengths = letters.ends - letters.starts + inserted
                word = np.repeat(np.arange(batch.num_rows), lengths)
                at = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + letters.starts[word]
                key, stop, _ = letters.keys(word, letters.nodes(word, at), at + 1 - inserted, width)
                own = np.where(at < letters.ends[word], letters.letters[np.minimum(at, len(letters.letters) - 1)], 0)
                yield pa.RecordBatch.from_arrays(
                    [_signed(key), pa.array(own.astype(np.int32)), _signed(last[word]),
                     pa.array((stop - letters.starts[word]).astype(np.int32))], ["key", "letter", "id", "position"])

    return words.select("word").mapInArrow(run, "key bigint, letter int, id bigint, position int")


def next_states(states: DataFrame, words: DataFrame, width: int) -> DataFrame:
    """The states (id, position, node) with the key of their node and the word's next ``width`` letters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            letters = Letters(batch.column(0).to_pylist())
            word = np.arange(batch.num_rows)
            start = letters.starts + batch.column(2).to_numpy(zero_copy_only=False)
            node = batch.column(3).to_numpy(zero_copy_only=False).view(np.uint64)
            key, stop, _ = letters.keys(word, node, start, width)
            yield pa.RecordBatch.from_arrays([_signed(key), batch.column(1), pa.array((stop - letters.starts).astype(np.int32))],
                                             ["key", "id", "position"])

    return (states.join(words.select(F.col("node").alias("id"), "word"), "id").select("word", "id", "position", "node")
            .mapInArrow(run, "key bigint, id bigint, position int"))


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """(word, near, near_n) for every two of the counted ``words`` (word, n) that differ by one letter, in both directions."""
    spark = words.sparkSession
    with_nodes(words).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    width, reached, level = FIRST_WIDTH, FIRST_WIDTH, 1
    met = (first_states(words, width).join(edges(words, width, True).withColumnRenamed("letter", "other"), "key")
           .where("letter != other").select("id", "position", F.col("child").alias("node"), "ends"))
    met.write.parquet(f"{folder}/states/level={level}")
    while reached < longest:
        width, level = 2 * width, level + 1
        left = spark.read.parquet(f"{folder}/states/level={level - 1}").where("not ends")
        # Edges start where states stand: no word is shorter than the letters read so far.
        deep = words.where(F.length("word") >= reached)
        (next_states(left, words, width).join(edges(deep, width, False), "key")
         .select("id", "position", F.col("child").alias("node"), "ends").write.parquet(f"{folder}/states/level={level}"))
        reached += width
    pairs = spark.read.parquet(f"{folder}/states").where("ends").select("id", "node")
    both = pairs.union(pairs.select("node", "id")).distinct()
    one = words.select(F.col("node").alias("id"), "word", "n")
    other = words.select("node", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # The hashes only propose pairs; the letters decide.
    return both.join(one, "id").join(other, "node").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def group_variants(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                   dominance: int = DOMINANCE) -> DataFrame:
    """Per word of the texts: its form, root, n, n_near and form_n.

    ``form`` is the most frequent near word (of equals the first in code-point order) if it occurs at
    least ``dominance`` times as often, else NULL. ``root`` is where the forms lead to from the word.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "spelling")
    count_words(docs, text, min_length, min_count).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    near = near_words(counts, folder).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    often = -F.col("best.less") >= dominance * F.col("n")
    (counts.join(near, "word", "left")
     .select("word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
             F.when(often, -F.col("best.less")).alias("form_n")).write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    leads = forms.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``dominance`` times as frequent as its variant, so chains are short; every round doubles the steps taken.
    steps, highest = 1, counts.agg(F.max("n")).first()[0] or 0
    while dominance ** steps < highest:
        onward = leads.select(F.col("word").alias("root"), F.col("root").alias("further"))
        leads = leads.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        steps *= 2
    return forms.join(leads, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
