"""Token ids, decoded text and token counts against the public tokenizer libraries."""

import hashlib
import os
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millrace.llm.bpe import Decoder, Encoder, default_tokenizer, encode_documents, sufficient_lookahead
from millrace.llm.token_counts import count_tokens, counter

# Made-up texts: blanks of many kinds, special strings, long runs, several scripts, control characters.
PARTS = ["a", "the", "tion", " ", "  ", "\n", "\t", "==", "'s", "12", "é", "ß", "中", "😀", "\x1c", "\x85", "\xa0",
         "<|endoftext|>", "<|", "<s>", "</s>", "▁", "A", "THE", "."]


def odd_texts():
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 60))) for _ in range(400)]
    texts += ["".join(draw.choices("abcdeth=-", k=3000)), " " * 700 + "x", "the cat " * 20_000, ""]
    return texts


def test_ids_and_decoded_text_equal_the_librarys(spark):
    texts = odd_texts()
    library = Tokenizer.from_file(default_tokenizer("byte_bpe_50k.json"))
    docs = spark.createDataFrame([*enumerate(texts), (9999, None)], "doc_id bigint, text string")
    docs = docs.selectExpr("*", "1 as n_tokens", "'x' as ids")
    rows = {r["doc_id"]: r for r in encode_documents(docs, default_tokenizer("byte_bpe_50k.json"), with_ids=True).collect()}
    for i, text in [*enumerate(texts), (9999, "")]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert rows[i]["ids"] == ids and rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        back = library.decode(ids, skip_special_tokens=False)
        assert rows[i]["decoded_sha256"] == hashlib.sha256(back.encode()).hexdigest()


def test_lookahead_follows_the_longest_chain_of_merges():
    # "ab" is made first; without a following "b", "a" would go to "xa" instead, which reaches two back.
    assert sufficient_lookahead([(b"a", b"b"), (b"x", b"a")]) == 1 + 1 + 2
    assert sufficient_lookahead([(b"ab", b"c"), (b"a", b"b")]) is None


def test_decoder_keeps_unfinished_characters():
    coder = Encoder(default_tokenizer("byte_bpe_50k.json"))
    ids = b"".join(coder.encode("中😀"))
    decoder = Decoder(coder.pieces)
    assert "".join(decoder.feed(ids[i:i + 4]) for i in range(0, len(ids), 4)) + decoder.finish() == "中😀"


def test_counts_equal_the_librarys(spark):
    texts = odd_texts()
    library = SentencePieceProcessor(model_file=default_tokenizer("piece_bpe_32k.model"))
    docs = spark.createDataFrame([*enumerate(texts), (9999, None)], "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in count_tokens(docs, default_tokenizer("piece_bpe_32k.model")).collect()}
    for i, text in [*enumerate(texts), (9999, "")]:
        expected = len(library.encode(text))
        assert tuple(rows[i])[1:] == (len(text.encode()), expected, expected > 4096)


def test_very_long_word_counts_like_a_short_one():
    word = "".join(random.Random(1).choices("abcdefgh", k=200))
    model = counter(default_tokenizer("piece_bpe_32k.model"))
    assert model.count_long("▁" + word) == int(model.count_batch(["▁" + word])[0])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_vocabulary_files_come_from_the_named_folder(name):
    assert default_tokenizer(name) == os.path.join(os.environ["TOKENIZER_DIR"], name)
