"""Quality scores on held-out documents and unusual rows."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from millrace.llm import quality, queries
from millrace.llm.quality import QualityModel, features_of, learn_and_score
from pyspark.sql import functions as F


def folder(scale):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def test_held_out_documents_are_ranked_and_cut_well(spark):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder('sf0.01')}/labels.parquet").collect()}
    rows = [r for r in queries.document_quality(spark, folder("sf0.01")).collect() if r["held_out"] and r["doc_id"] in labels]
    good = np.array([r["score"] for r in rows if labels[r["doc_id"]] == 1])
    bad = np.array([r["score"] for r in rows if labels[r["doc_id"]] == 0])
    assert len(good) > 50 and len(bad) > 5
    assert (good[:, None] > bad[None, :]).mean() > 0.97
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in rows]) > 0.95


def test_scores_do_not_depend_on_neighbouring_texts():
    texts = ["One. Two three!", None, "", "  \n ", "x" * 5000, "word " * 3000, "é|è|ê 12", "\n".join(["Same line."] * 40)]
    together = features_of(pa.array(texts, pa.string()))
    alone = np.concatenate([features_of(pa.array([t], pa.string())) for t in texts])
    assert np.allclose(together, alone) and np.isfinite(together).all()


def test_missing_labels_and_columns_of_the_same_name(spark):
    docs = spark.createDataFrame([(1, "Some text."), (2, None), (None, "x")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert [r["score"] for r in learn_and_score(docs, none, F.lit(True)).collect()] == [0.5] * 3
    only_good = spark.createDataFrame([(1, 1), (2, None)], "doc_id bigint, quality int")
    assert [r["score"] for r in learn_and_score(docs, only_good, F.lit(True)).collect()] == [1.0] * 3


def test_every_labelled_text_counts(spark, monkeypatch):
    # Made-up texts. One bad text in fifty is in capitals, the others are long rows of digits.
    monkeypatch.setattr(quality, "GROUP_TEXTS", 300)
    docs = spark.range(2000).selectExpr("id AS doc_id", """CASE WHEN id % 100 = 0 THEN 'LOUD WORDS ONLY HERE'
        WHEN id % 2 = 0 THEN repeat(concat(id, ' '), 2000) ELSE concat('A calm sentence about the number ', id, '.') END AS text""")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS quality")
    scored = learn_and_score(docs, labels, F.lit(True))
    assert scored.where("predicted != doc_id % 2").count() == 0


def test_pairs_teach_the_order():
    rows = np.random.default_rng(1).normal(size=(400, 3))
    labels = (rows[:, 0] > 0.8).astype(int)
    model = QualityModel().fit(rows, labels, labels.mean())
    assert ((model.score(rows) >= 0.5) == (labels == 1)).mean() > 0.97
