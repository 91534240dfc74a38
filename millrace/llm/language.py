"""Language identification by compression.

Each language has a zstandard dictionary of raw sample text. A text is compressed with every
dictionary in turn; the one that makes it smallest names the language, and a narrow margin over the
second smallest means that no learned language fits. Texts are reduced to lower-case words first, so
case, digits and punctuation play no part, and compressed in short blocks, so that the dictionary
and not the text itself is what later words are compared with.

NULL texts and texts without a letter are ``und`` with score 0. With a single learned language
every text with letters gets it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from millrace.llm.text_arrays import portions

UNDETERMINED = "und"
DICTIONARY_BYTES = 96 * 1024
SAMPLE_TEXTS = 150
SAMPLE_CHARS = 3000
BLOCK_WORDS = 300
# Short matches count: languages differ in syllables and endings more than in whole phrases.
SETTINGS = zstandard.ZstdCompressionParameters.from_level(
    3, min_match=4, write_content_size=False, write_checksum=False)
MIN_MARGIN = 0.005
_PLAIN = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def word_blocks(text: str) -> list[bytes]:
    """The lower-case words of a text in blocks, each with its distinct words and one blank between them."""
    words = text.lower().encode("utf-8").translate(_PLAIN).split()
    return [b" ".join(dict.fromkeys(words[i:i + BLOCK_WORDS])) for i in range(0, len(words), BLOCK_WORDS)]


def sample_texts(docs: DataFrame, lang: str = "lang", text: str = "text", order: str = "doc_id",
                 texts: int = SAMPLE_TEXTS) -> dict[str, list[str]]:
    """Up to ``texts`` passages per language, of at most ``SAMPLE_CHARS`` each, chosen by hash of ``order``."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.pmod(F.xxhash64(order), F.lit(1 << 30)).alias("draw"))
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    # Twice the share needed; a language's surplus is cut after collecting.
    wanted = F.lit(False)
    for name, count in counts.items():
        wanted |= (F.col("lang") == name) & (F.col("draw") < int(min(1.0, 2 * texts / count) * (1 << 30)))
    rows = labelled.where(wanted).select("lang", "draw", F.substring("text", 1, SAMPLE_CHARS).alias("text")).collect()
    found: dict[str, list[str]] = {name: [] for name in sorted(counts)}
    for row in sorted(rows, key=lambda r: (r["lang"], r["draw"], r["text"])):
        if len(found[row["lang"]]) < texts:
            found[row["lang"]].append(row["text"])
    return found


def build_dictionaries(samples: dict[str, list[str]], size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Raw dictionary content per language, an equal share from every sampled text.

    Labels can be wrong and texts can quote another language. So dictionaries of every other text
    first judge the texts between them, and only texts found to be in their own language stay.
    """
    passages = {lang: [b" ".join(word_blocks(t)) for t in texts] for lang, texts in samples.items()}
    kept: dict[str, list[bytes]] = {lang: [] for lang in passages}
    for part in (0, 1):
        model = LanguageModel({lang: content for lang, texts in passages.items()
                               if (content := _content(texts[part::2], size))})
        for lang, texts in passages.items():
            kept[lang] += [t for t in texts[1 - part::2] if lang in model.names and model.closest([t]) == lang]
    return {lang: content for lang, texts in passages.items() if (content := _content(kept[lang] or texts, size))}


def _content(texts: list[bytes], size: int) -> bytes:
    content = b" ".join(t[:max(200, size // len(texts))] for t in texts)[-size:]
    return content if len(content) >= 8 else b""  # zstandard takes no shorter dictionary


class LanguageModel:
    """Compressors for all learned languages, made once per task."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.names = list(dictionaries)
        self.compress = []
        for content in dictionaries.values():
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(compression_params=SETTINGS)
            self.compress.append(zstandard.ZstdCompressor(dict_data=raw, compression_params=SETTINGS).compress)

    def sizes(self, blocks: list[bytes]) -> np.ndarray:
        """Compressed bytes of all blocks with each dictionary."""
        return np.array([sum(len(compress(b)) for b in blocks) for compress in self.compress], float)

    def closest(self, blocks: list[bytes]) -> str:
        return self.names[int(self.sizes(blocks).argmin())]

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, score from 0 to 1, and relative margin over the second language."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        sizes = self.sizes(word_blocks(text))
        best = int(sizes.argmin())
        if len(sizes) == 1:
            return self.names[0], 1.0, 1.0
        second = float(np.delete(sizes, best).min())
        return self.names[best], float(1 / np.exp(sizes[best] - sizes).sum()), (second - sizes[best]) / second


def predict_languages(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
                      min_margin: float = MIN_MARGIN) -> DataFrame:
    """``docs`` with lang_pred, score and accepted (a language fits by a clear margin).

    The three columns replace columns of the same names.
    """
    kept = docs.drop("lang_pred", "score", "accepted")
    names = kept.columns
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
             StructField("accepted", BooleanType())]
    schema = StructType([*kept.schema.fields, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(dictionaries)
        for batch in portions(batches, names.index(text)):
            found = [model.predict(value.as_py()) for value in batch.column(names.index(text))]
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                pa.array([f[0] != UNDETERMINED and f[2] >= min_margin for f in found], pa.bool_())],
                [*names, "lang_pred", "score", "accepted"])

    return kept.mapInArrow(run, schema)


def key_fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def learn_and_predict(docs: DataFrame, training: Column, key: str = "doc_id") -> DataFrame:
    """Build dictionaries from the rows where ``training`` holds and predict every row's language."""
    dictionaries = build_dictionaries(sample_texts(docs.where(training), order=key))
    return predict_languages(docs.select(key, "text"), dictionaries).drop("text")
