"""Benchmark passages in documents, also where numbers, names or units were exchanged.

Words are canonicalised first: a number, a unit after a number and a name inside a sentence become
typed placeholders, every other word its lower-case form without punctuation. Windows of these
templates are hash-joined between benchmark and documents, window by window. Hits of one document and
item at about the same distance belong to one occurrence; it counts if it covers enough of the item and
if every exchanged value was exchanged for the same new one throughout, as a re-parameterised question
does and a chance likeness does not. Windows copied with all their values need no such check.

Windows with fewer than half literal words are joined on their exact words, numbers and names included.
So are items shorter than a window, wherever they stand in a text. An item of fewer than four words is an
everyday phrase and matches only texts that consist of it alone. NULL and blank texts hold no windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from millrace.llm.members import rows_without
from millrace.llm.text_arrays import mix, shingle_hashes, slices, spans, text_bytes, word_hashes
from millrace.session import scratch_folder

WINDOW_WORDS = 8
MIN_LITERALS = 4
MIN_WORDS = 13
FILTER_BITS = 22
# So many neighbouring names at most make one placeholder.
NAME_WORDS = 4
# Hits of one occurrence may lie so many words apart where words were added or left out.
DRIFT = 4
BROADCAST_WINDOWS = 1_000_000
NUMBER, NAME, UNIT = (np.uint64(n) for n in (11, 12, 13))
# Measures and currencies whose exchange does not make a new question.
UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces ton tons
ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months
year years cent cents dollar dollars euro euros percent degrees""".split()

_LETTER = np.array([chr(b).isalnum() and b < 128 or b >= 128 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LOWER = np.array([b | 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_STOP = np.isin(np.arange(256), [*b".!?:;\n\""])


def _plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes, which bytes stand in words, and word spans. A point or comma between digits is part of a number."""
    inside = _LETTER[data]
    digit = _DIGIT[data]
    inside[1:-1] |= ((data[1:-1] == 46) | (data[1:-1] == 44)) & digit[:-2] & digit[2:]
    lower = _LOWER[data]
    # Accented Latin capitals are C3 80 to C3 9E in UTF-8, their small forms lie 32 higher.
    lower[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)] += 32
    return lower, inside, *spans(data, inside, offsets)


def _unit_hashes() -> np.ndarray:
    data, offsets = text_bytes(pa.array([" ".join(UNITS)]))
    lower, inside, begin, end, _ = _plain_words(data, offsets)
    return np.sort(word_hashes(lower, begin, end, inside))


UNIT_HASHES = _unit_hashes()


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Canonical words of all texts as hashes or placeholders, hashes of what they stand for, their spans, and each text's first word.

    Neighbouring names share a placeholder, so a name may be exchanged for one with more words.
    """
    lower, inside, begin, end, first = _plain_words(data, offsets)
    words = word_hashes(lower, begin, end, inside)
    if not len(words):
        return words, words, begin, end, first
    number = _DIGIT[data[begin]]
    after_number = np.append(False, number[:-1])
    after_number[first[:-1][first[:-1] < len(words)]] = False
    unit = after_number & np.isin(words, UNIT_HASHES)
    # A name: a capital followed by a small letter, with no sentence end between it and the word before.
    second = data[np.minimum(begin + 1, len(data) - 1)]
    capital = (_UPPER[data[begin]] & ~_UPPER[second] | (data[begin] == 0xC3) & (lower[begin + 1 - (begin + 1 == len(data))] != second)) & (end - begin > 1)
    stops = np.append(0, np.cumsum(_STOP[data]))
    fresh = np.append(True, stops[begin[1:]] > stops[end[:-1]])
    fresh[first[:-1][first[:-1] < len(words)]] = True
    name = capital & ~fresh & ~number & ~unit
    place = np.arange(len(words))
    run = place - np.maximum.accumulate(np.where(name & np.append(False, name[:-1]), 0, place))
    kept = np.flatnonzero(~name | (run % NAME_WORDS == 0))
    exact = np.add.reduceat(mix(words + run.astype(np.uint64)), kept)
    words = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, words)))
    return words[kept], exact, begin[kept], end[np.append(kept[1:], len(words)) - 1], np.searchsorted(kept, first)


def windows(texts: DataFrame, key: str, text: str, wanted: np.ndarray | None = None, sizes: list[int] | None = None) -> DataFrame:
    """Windows (key, window, place, words, slots) of all texts; only those that may be ``wanted``, if given.

    ``wanted`` is a bit table over the upper bits of window hashes. ``slots`` holds the values behind
    the placeholders, in order. Exact windows of the shorter ``sizes`` are added; without ``sizes``, one
    for each text that is itself so short.
    """
    schema = StructType([StructField(key, texts.schema[key].dataType), StructField("window", LongType()),
                         StructField("place", IntegerType()), StructField("words", IntegerType()),
                         StructField("slots", ArrayType(StringType()))])
    low = np.uint64(16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            rows, found, places, lengths, slots = [], [], [], [], []
            for start, stop in slices(offsets):
                part, inner = data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
                words, exact, begin, end, first = templates(part, inner)
                opened = np.append(0, np.cumsum(words < low))
                for size in [WINDOW_WORDS, *(range(MIN_LITERALS, WINDOW_WORDS) if sizes is None else sizes)]:
                    hashes, runs = shingle_hashes(exact, first, size)
                    owner = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
                    at = first[:-1][owner] + np.arange(len(hashes)) - runs[:-1][owner]
                    last = np.minimum(at + size, first[1:][owner])
                    hashes = mix(hashes + np.uint64(size))
                    if size == WINDOW_WORDS:
                        literals = last - at - (opened[last] - opened[at])
                        alike = literals >= np.minimum(MIN_LITERALS, last - at)
                        hashes = np.where(alike, shingle_hashes(words, first, size)[0], hashes)
                        keep = np.ones(len(hashes), bool)
                    else:
                        keep = last - at == size
                        if sizes is None:
                            keep &= np.diff(first)[owner] == size
                    if wanted is not None:
                        keep &= wanted[hashes >> np.uint64(64 - FILTER_BITS)]
                    for hit in np.flatnonzero(keep).tolist():
                        a, b, text_no = int(at[hit]), int(last[hit]), int(owner[hit])
                        rows.append(start + text_no)
                        found.append(int(hashes[hit].astype(np.int64)))
                        places.append(a - int(first[text_no]))
                        lengths.append(b - a)
                        slots.append([" ".join(part[begin[i]:end[i]].tobytes().decode("utf-8", "replace").split())
                                      for i in range(a, b) if words[i] < low])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.int64()),
                 pa.array(places, pa.int32()), pa.array(lengths, pa.int32()), pa.array(slots, pa.list_(pa.string()))], schema.names)

    return texts.select(key, F.col(text).alias("__text")).mapInArrow(run, schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """Per document and benchmark item it contains: words covered, the item's words, and whether values were exchanged."""
    asked = windows(benchmark, item, item_text).withColumnRenamed("place", "item_place").withColumnRenamed("slots", "asked").cache()
    # The upper bits of all benchmark windows make a table of fixed size that spares the join most windows.
    prefix = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[[row[0] for row in asked.select(prefix).distinct().toLocalIterator()]] = True
    small = asked.count() <= BROADCAST_WINDOWS
    sizes = sorted(row[0] for row in asked.where(F.col("words").between(MIN_LITERALS, WINDOW_WORDS - 1)).select("words").distinct().collect())
    hits = windows(docs, key, text, wanted, sizes).drop("words").join(F.broadcast(asked) if small else asked, "window")

    # Hits are put together at one distance, and also in two overlapping rows of ranges of distances.
    distance = F.col("place") - F.col("item_place")
    ranges = [F.struct(F.lit(n).alias("kind"), F.floor((distance + shift) / width).alias("at"))
              for n, (shift, width) in enumerate([(0, 1), (0, 2 * DRIFT), (DRIFT, 2 * DRIFT)])]
    hits = hits.withColumn("spot", F.explode(F.array(*ranges)))
    spot = [key, item, "spot"]
    pairs = F.arrays_zip("asked", "slots")
    here = F.struct("item_place", "words")
    matched = hits.groupBy(*spot).agg(F.collect_set(here).alias("places"), F.flatten(F.collect_set(pairs)).alias("pairs"),
                                      F.collect_set(F.when(F.col("asked") == F.col("slots"), here)).alias("same_places"))
    lengths = asked.groupBy(item).agg(F.max(F.col("item_place") + F.col("words")).alias("item_words"))

    def covered(places: str) -> F.Column:
        words = F.transform(places, lambda p: F.sequence(p["item_place"], p["item_place"] + p["words"] - 1))
        return F.size(F.array_distinct(F.flatten(words)))

    values = F.array_distinct("pairs")
    consistent = F.size(values) == F.size(F.array_distinct(F.transform(values, lambda v: v["asked"])))
    changed = F.exists(values, lambda v: v["asked"] != v["slots"])
    return (matched.join(F.broadcast(lengths) if small else lengths, item)
            # Where values were exchanged inconsistently, only the windows copied with their values count.
            .select(key, item, F.when(consistent, covered("places")).otherwise(covered("same_places")).alias("matched_words"),
                    "item_words", changed.alias("exchanged"))
            .where(F.col("matched_words") >= F.least(F.lit(MIN_WORDS), "item_words"))
            .groupBy(key, item).agg(F.max("matched_words").alias("matched_words"), F.first("item_words").alias("item_words"),
                                    F.min("exchanged").alias("exchanged")))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    folder = scratch_folder(docs.sparkSession, "leaks")
    find_leaks(docs, benchmark, key, text).select(key).distinct().write.parquet(folder)
    return rows_without(docs, docs.sparkSession.read.parquet(folder), key)
