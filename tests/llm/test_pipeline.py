"""The corpus pipeline on made-up documents, and operators on scripts without blanks."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from millrace.llm import decontamination, fingerprints, jaccard_join
from millrace.session import scratch_folder

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double"
LABELS = "doc_id bigint, quality int, toxic int"


def sentence(rng, words):
    return " ".join(rng.choice("ba co du fe gi ho ju ka lo mi nu po".split()) + rng.choice("ra so ti vu we".split()) for _ in range(words))


def run(spark, docs, labels, items):
    folder = scratch_folder(spark, "made-up-corpus")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_unlabelled_corpus_loses_only_copies_and_leaks(spark):
    rng = random.Random(3)
    texts = [sentence(rng, 60) for _ in range(40)]
    item = sentence(rng, 20)
    docs = [(i, text, None, None, len(text), 0.5) for i, text in enumerate(texts)]
    docs += [(100, texts[3], None, "copy", None, None), (101, texts[4] + " the end", None, None, None, None),
             (102, f"{sentence(rng, 30)} {item} {sentence(rng, 30)}", None, None, None, None), (103, texts[5], None, None, None, None)]
    docs.append(docs[5])
    kept = sorted(r["doc_id"] for r in run(spark, docs, [], [(1, item), (2, None)]).collect())
    assert kept == [*range(40)]


def test_empty_tables(spark):
    assert run(spark, [], [], []).collect() == []


@pytest.fixture(scope="module")
def chinese():
    rng = random.Random(8)
    return ["".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(300)) for _ in range(6)]


def test_near_copies_without_blanks(spark, chinese):
    rows = [*enumerate(chinese), (10, chinese[0][:150] + "好" + chinese[0][151:]), (11, chinese[1][:120])]
    found = {r["doc_id"]: r["class_id"] for r in jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {**{i: i for i in range(6)}, 10: 0, 11: 11}


def test_leaks_without_blanks(spark, chinese):
    docs = spark.createDataFrame([(1, chinese[0]), (2, chinese[1][:100] + chinese[2][50:100] + chinese[1][100:])], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, chinese[2][50:100]), (8, chinese[3])], "item_id bigint, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()] == [(2, 7)]


def test_fingerprints_without_blanks(chinese):
    whole, half = fingerprints.sketch_all(pa.array([chinese[0], chinese[0][:150]]))
    assert 0.3 < fingerprints.resemblance(whole, half) < 0.7
