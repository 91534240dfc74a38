"""Byte-level BPE encoding and decoding as streaming transducers with constant memory.

Merging is settled from low ranks to high ones, so text that follows can change an earlier token
boundary only through a chain of merges of rising rank, each of which takes what the one before it
left. The longest such chain of a merge list, in bytes, is its *sufficient lookahead*: a boundary
further than that from the end of what has been read is final. ``Encoder`` reads a long run in
windows, emits the tokens that are final and carries only the rest on. ``Decoder`` turns ids back
into text piece by piece and keeps nothing but an unfinished character between pieces.

``encode_documents`` applies both to a table: NULL counts as empty text, an empty text has no
tokens, special strings inside a text become their own token.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from millrace.llm.text_arrays import portions

# The public split pattern of byte-level BPE; White_Space stands for \s as tokenizer libraries read it.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same pattern for texts of Latin-1 characters only, where plain character ranges are faster.
_LETTER, _NUMBER, _BLANK = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
SPLIT_LATIN = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_BLANK}{_LETTER}{_NUMBER}]+"
    f"|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
# A blank between a visible character and a letter always starts a new piece, so text may be cut there.
CUT = regex.compile(r"(?<=\P{White_Space}) (?=\p{L})")
BLOCK_CHARS = 1 << 16
CACHED_PIECES = 300_000
CACHED_LENGTH = 48
NO_PAIR = 1 << 60


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, as character -> byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    shifted = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int | None:
    """Bytes after which a token boundary is final; None if the list gives no such bound.

    A merge moves the leftmost changed boundary by its left part. The next merge of the chain has a
    higher rank and a right part that begins with what stands at that boundary. Going from the last
    merge to the first, ``farthest`` holds the longest chain that can go on from each beginning.
    """
    made = {a + b: rank for rank, (a, b) in reversed([*enumerate(merges)])}
    farthest: dict[bytes, int] = {}
    longest = 0
    for rank in range(len(merges) - 1, -1, -1):
        left, right = merges[rank]
        if any(len(part) > 1 and made.get(part, rank) >= rank for part in (left, right)):
            return None
        reach = len(left) + farthest.get(left, 0)
        longest = max(longest, reach)
        for size in range(1, len(right) + 1):
            start = right[:size]
            if farthest.get(start, 0) < reach:
                farthest[start] = reach
    return longest + max((len(a) + len(b) for a, b in merges), default=1)


class Encoder:
    """Encodes texts with one merge list; keeps the ids of short pieces it has met (bounded)."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        vocab = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()
                 if all(c in alphabet for c in token)}
        merges = [tuple(map(as_bytes, m.split(" ") if isinstance(m, str) else m)) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        self.pieces: list[bytes] = [b""] * self.size
        for token, i in [*vocab.items(), *((text.encode(), i) for text, i in self.special.items())]:
            self.pieces[i] = token
        self.byte_ids = [vocab.get(bytes([b]), 0) for b in range(256)]
        self.pairs = {vocab[a] * self.size + vocab[b]: rank for rank, (a, b) in enumerate(merges)}
        self.made = [vocab[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead(merges)
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merge list to symbols until no pair is left."""
        size, pairs, made = self.size, self.pairs.get, self.made
        ranks = [pairs(a * size + b, NO_PAIR) for a, b in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) != NO_PAIR:
            i = ranks.index(rank)
            ids[i] = new = made[rank]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = pairs(ids[i - 1] * size + new, NO_PAIR)
            if i < len(ranks):
                ranks[i] = pairs(new * size + ids[i + 1], NO_PAIR)
        return ids

    def stream(self, data: bytes) -> Iterator[list[int]]:
        """Tokens of one piece of any length, emitted as soon as no later byte can change them."""
        hold = self.lookahead
        if hold is None or len(data) <= 2 * hold:
            yield self.merge([*map(self.byte_ids.__getitem__, data)])
            return
        start = 0
        while start < len(data):
            window = data[start:start + 2 * hold]
            ids = self.merge([*map(self.byte_ids.__getitem__, window)])
            if start + len(window) < len(data):
                final, keep = 0, 0
                for i in ids:
                    if final + len(self.pieces[i]) > len(window) - hold:
                        break
                    final += len(self.pieces[i])
                    keep += 1
                ids, window = ids[:keep], window[:final]
            start += len(window)
            yield ids

    def piece(self, text: str) -> bytes:
        """The ids of one piece as little-endian 32-bit integers."""
        found = b"".join(struct.pack(f"<{len(ids)}I", *ids) for ids in self.stream(text.encode("utf-8")))
        if len(text) <= CACHED_LENGTH:
            if len(self.known) >= CACHED_PIECES:
                self.known.clear()
            self.known[text] = found
        return found

    def encode(self, text: str) -> Iterator[bytes]:
        """The ids of a text, block by block."""
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                yield struct.pack("<I", self.special[part])
                continue
            try:
                part.encode("latin-1")
                split = SPLIT_LATIN.findall
            except UnicodeEncodeError:
                split = SPLIT.findall
            start, known, piece = 0, self.known.get, self.piece
            while start < len(part):
                cut = CUT.search(part, start + BLOCK_CHARS) if len(part) - start > BLOCK_CHARS else None
                stop = cut.start() if cut else len(part)
                yield b"".join([known(p) or piece(p) for p in split(part, start, stop)])
                start = stop


class Decoder:
    """Turns blocks of ids into text; bytes of an unfinished character wait for the next block."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes) -> str:
        return self.state.decode(b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())))

    def finish(self) -> str:
        return self.state.decode(b"", True)


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> Encoder:
    """One encoder per Python worker and vocabulary file."""
    return Encoder(tokenizer_file)


def encode_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                     keep: Iterable[str] = (), with_ids: bool = False) -> DataFrame:
    """Per document: token count, digests of its ids and of the decoded text, and the ids if asked for.

    ``keep`` names columns to carry along. The vocabulary file must exist on every executor. Digests
    are lower-case SHA-256 over the ids as little-endian 32-bit integers and over UTF-8 text.
    """
    read = docs.select(key, *keep, F.col(text).alias("__text"))
    names = read.columns[:-1]
    added = [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
             StructField("decoded_sha256", StringType())]
    schema = StructType([*read.schema.fields[:-1], *added,
                         *[StructField("ids", ArrayType(IntegerType()))] * with_ids])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer_file)
        for batch in portions(batches, len(names)):
            counts, digests, back, lists = [], [], [], []
            for value in batch.column(len(names)):
                ids_hash, text_hash, count, ids = hashlib.sha256(), hashlib.sha256(), 0, []
                decoder = Decoder(coder.pieces)
                for block in coder.encode(value.as_py() or ""):
                    ids_hash.update(block)
                    count += len(block) // 4
                    text_hash.update(decoder.feed(block).encode("utf-8"))
                    if with_ids:
                        ids.append(np.frombuffer(block, "<i4"))
                text_hash.update(decoder.finish().encode("utf-8"))
                counts.append(count)
                digests.append(ids_hash.hexdigest())
                back.append(text_hash.hexdigest())
                if with_ids:
                    lists.append(np.concatenate(ids) if ids else np.zeros(0, np.int32))
            columns = [*batch.columns[:len(names)], pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                       pa.array(back, pa.string())]
            labels = [*names, "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array(lists, pa.list_(pa.int32())))
                labels.append("ids")
            yield pa.RecordBatch.from_arrays(columns, labels)

    return read.mapInArrow(run, schema)


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
