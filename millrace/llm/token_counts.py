"""Token counts under a piece-based BPE model, by merging many words at once in numpy.

Words a task has not met yet are held together as one ragged array of symbols. In every round each
word applies its best pair (highest score, then leftmost), all words in the same pass, until no word
has a pair left; what counts is how many symbols survive. Counts of frequent words are kept in a
bounded table, so a text costs one lookup per word.

NULL counts as empty text and an empty text has no tokens. Special strings inside a text are
ordinary text.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from millrace.llm.text_arrays import portions

CACHED_WORDS = 300_000
CACHED_LENGTH = 48
BATCHED_LENGTH = 256
BATCH_SYMBOLS = 1 << 18
MARK = "▁"


class PieceCounter:
    """Counts the tokens of texts as the model's own library would, without begin or end tokens."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.normalize = model.Normalize
        pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        usable = [i for i in range(len(pieces))
                  if not (model.IsByte(i) or model.IsControl(i) or model.IsUnknown(i) or model.IsUnused(i))]
        ids = {pieces[i]: i for i in usable}
        scores = {s: rank for rank, s in enumerate(sorted({model.GetScore(i) for i in usable}, reverse=True))}
        self.size = len(pieces) + 1
        pairs = sorted((ids[p[:k]] * self.size + ids[p[k:]], scores[model.GetScore(i)], i)
                       for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.keys, self.ranks, self.made = (np.array(c, np.int64) for c in zip(*pairs))
        self.none = len(scores)
        self.symbols = {p: i for p, i in ids.items() if len(p) == 1}
        # A character outside the vocabulary becomes one token per byte and never merges.
        self.foreign = len(pieces)
        # No piece has the mark after another character, or a line break, so words end there.
        inner = any(MARK in p.lstrip(MARK) for p in ids)
        lines = any("\n" in p for p in ids)
        self.split = re.compile(r"(?s).+" if inner else f"{MARK}*[^{MARK}]+|{MARK}+" if lines
                                else f"{MARK}*[^{MARK}\n]+|{MARK}+|\n+").findall
        self.plain = self._keeps_plain_text()
        self.known: dict[str, int] = {}

    def _keeps_plain_text(self) -> bool:
        """Whether normalising only marks blanks, so that it need not be called for each text."""
        probe = " a  B\n\tﬁ ½ é é 　Å​\x07"
        return self.normalize(probe) == MARK + probe.replace(" ", MARK) and self.normalize("a ") == f"{MARK}a{MARK}"

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols (the lowest merges first) and the symbol it makes."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        return np.where(found, self.ranks[at], self.none), self.made[at]

    def count_batch(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, all words merged round by round together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = "".join(words)
        get, foreign = self.symbols.get, self.foreign
        ids = np.fromiter((get(c, foreign) for c in chars), np.int64, len(chars))
        word = np.repeat(np.arange(len(words)), lengths)
        bytes_each = np.ones(len(chars), np.int64)
        for i in np.flatnonzero(ids == foreign):
            bytes_each[i] = len(chars[i].encode("utf-8"))
        counts = np.bincount(word, bytes_each, len(words)).astype(np.int64)
        while len(ids) > 1:
            ranks, made = self.rank(ids[:-1], ids[1:])
            ranks[word[:-1] != word[1:]] = self.none
            # One key orders pairs by rank, then place; its minimum per word is that word's next merge.
            keys = np.append(ranks, self.none) * len(ids) + np.arange(len(ids))
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(keys, starts)
            live = best < self.none * len(ids)
            at = best[live] % len(ids)
            if not len(at):
                break
            counts[word[at]] -= 1
            ids[at] = made[at]
            keep = np.repeat(live, np.diff(np.append(starts, len(ids))))
            keep[at + 1] = False
            ids, word = ids[keep], word[keep]
        return counts

    def count_long(self, word: str) -> int:
        """Tokens of one very long word: the same merges from a heap, in n log n steps."""
        ids = np.array([self.symbols.get(c, self.foreign) for c in word], np.int64)
        count = len(ids) + sum(len(c.encode("utf-8")) - 1 for c, i in zip(word, ids) if i == self.foreign)
        ranks, made = self.rank(ids[:-1], ids[1:])
        heap = [(int(r), i, int(ids[i]), int(ids[i + 1]), int(made[i]))
                for i, r in enumerate(ranks) if r < self.none]
        heapq.heapify(heap)
        symbols = ids.tolist()
        before, after = [*range(-1, len(ids) - 1)], [*range(1, len(ids) + 1)]
        while heap:
            _, i, left, right, new = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = new, -1, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            count -= 1
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(symbols):
                    rank, made = self.rank(np.array([symbols[a]]), np.array([symbols[b]]))
                    if rank[0] < self.none:
                        heapq.heappush(heap, (int(rank[0]), a, symbols[a], symbols[b], int(made[0])))
        return count

    def learn(self, words: set[str]) -> dict[str, int]:
        """Counts of words not met before, merged in batches of bounded size."""
        found = {w: self.count_long(w) for w in words if len(w) > BATCHED_LENGTH}
        batch, symbols = [], 0
        for word in sorted(words - found.keys(), key=len):
            batch.append(word)
            symbols += len(word)
            if symbols >= BATCH_SYMBOLS:
                found.update(zip(batch, self.count_batch(batch).tolist()))
                batch, symbols = [], 0
        if batch:
            found.update(zip(batch, self.count_batch(batch).tolist()))
        return found

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        split = [self.split(MARK + t.replace(" ", MARK) if self.plain else self.normalize(t)) if t else []
                 for t in texts]
        new = self.learn(set().union(*split) - self.known.keys())
        if len(self.known) + len(new) > CACHED_WORDS:
            new |= {w: self.known[w] for words in split for w in words if w in self.known}
            self.known = {}
        table = self.known
        table.update(new)
        counts = [sum(map(table.__getitem__, words)) for words in split]
        for word in [w for w in new if len(w) > CACHED_LENGTH]:
            table.pop(word, None)
        return counts


@lru_cache(maxsize=2)
def counter(model_file: str) -> PieceCounter:
    """One counter per Python worker and model file."""
    return PieceCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, key: str = "doc_id", text: str = "text",
                 keep: Iterable[str] = ()) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    ``keep`` names columns to carry along. The model file must exist on every executor.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    sized = docs.select(key, *keep, size.alias("n_bytes"), F.col(text).alias("__text"))
    names = sized.columns[:-1]
    schema = StructType([*sized.schema.fields[:-1], StructField("n_tokens", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = counter(model_file)
        for batch in portions(batches, len(names)):
            texts, counts, group, size = batch.column(len(names)), [], [], 0
            for value in texts:
                group.append(value.as_py() or "")
                size += len(group[-1])
                if size > 1 << 20:
                    counts += model.count(group)
                    group, size = [], 0
            counts += model.count(group)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], pa.array(counts, pa.int64())],
                                             [*names, "n_tokens"])

    return sized.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > limit)
