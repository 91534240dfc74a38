"""Fingerprints, the near-duplicate join and leak search against brute force on made-up texts."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import fingerprints, jaccard_join
from millrace.llm.decontamination import find_leaks, remove_leaks
from millrace.llm.jaccard_join import keep_one_of_each, near_duplicates, prefix_length
from millrace.llm.rare_shingles import pairs_across_groups
from millrace.llm.text_arrays import set_digest, shingle_sets

WORDS = [a + b for a in "bcdfghklmnprst" for b in ("an", "el", "ir", "os", "um", "ay")]


def text_of(draw, count):
    return " ".join(draw.choices(WORDS, k=count))


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def edited(draw, text, share):
    words = text.split()
    for i in draw.sample(range(len(words)), max(1, int(len(words) * share))):
        words[i] = draw.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    found = [text_of(draw, draw.randint(40, 200)) for _ in range(60)]
    # One text with many copies and many light edits, several pairs, and odd rows.
    found += [found[0]] * 30 + [edited(draw, found[0], 0.02) for _ in range(60)]
    found += [edited(draw, found[i], 0.01) for i in range(1, 15)] + [None, None, "", " \n", "one", "ONE", "a b"]
    return found


def test_every_similar_pair_is_in_one_class(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string").selectExpr("*", "'x' as class_id")
    rows = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert len(rows) == len(texts)
    sets = [shingles(t) for t in texts]
    for i, a in enumerate(sets):
        near = [j for j, b in enumerate(sets) if j != i and a and b and jaccard(a, b) >= 0.8]
        assert all(rows[i]["class_id"] == rows[j]["class_id"] for j in near)
        assert (rows[i]["links"] > 0) == bool(near)
        assert near or rows[i]["class_id"] == i
    kept = {r["doc_id"] for r in keep_one_of_each(docs).collect()}
    assert kept == {r["class_id"] for r in rows.values()}


@pytest.mark.parametrize("chunk", [1000, 40])
def test_every_link_in_a_large_group_of_edits_is_counted(spark, monkeypatch, chunk):
    monkeypatch.setattr(jaccard_join, "CHUNK_TEXTS", chunk)
    draw = random.Random(12)
    base = text_of(draw, 150)
    texts = [edited(draw, base, 0.015) for _ in range(300)] + [text_of(draw, 150) for _ in range(20)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["links"] for r in near_duplicates(docs).collect()}
    sets = [shingles(t) for t in texts]
    assert found == {i: sum(j != i and jaccard(a, b) >= 0.8 for j, b in enumerate(sets)) for i, a in enumerate(sets)}


def test_no_link_is_lost_where_the_forest_finds_few(spark):
    draw = random.Random(31)
    texts = [text_of(draw, draw.randint(5, 150)) for _ in range(150)]
    texts += [edited(draw, t, 0.05) for t in texts for _ in range(2)]
    # Every text ends in the same common words.
    texts = [t + " and that was the whole of it" for t in texts]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["links"] for r in near_duplicates(docs, threshold=0.5, recall=0.0).collect()}
    sets = [shingles(t) for t in texts]
    assert found == {i: sum(j != i and jaccard(a, b) >= 0.5 for j, b in enumerate(sets)) for i, a in enumerate(sets)}


def test_texts_that_quote_each_other_are_no_candidates(spark, tmp_path):
    draw = random.Random(12)
    passages = {(i, j): text_of(draw, 30) for i in range(20) for j in range(i)}
    texts = [" ".join(passages[max(i, j), min(i, j)] for j in range(20) if j != i) for i in range(20)]
    texts.append(edited(draw, texts[0], 0.01))
    rows = [(set_digest(s), i, i) for i, s in enumerate(shingle_sets(pa.array(texts), 5))]
    members = spark.createDataFrame(rows, "content binary, doc bigint, group bigint")
    found = pairs_across_groups(spark.createDataFrame([(t,) for t in texts], "text string"), members, str(tmp_path), 5, 0.8)
    assert [tuple(r) for r in found.collect()] == [(0, 20)]
    # Nearly all of the 210 pairs have some rare shingle in common.
    assert spark.read.parquet(f"{tmp_path}/across").count() < 10


def test_one_text_is_kept_of_many_edits_that_only_resemble_the_original(spark):
    draw = random.Random(9)
    base = text_of(draw, 150)
    texts = [edited(draw, base, 0.02) for _ in range(600)] + [base]
    assert all(jaccard(shingles(base), shingles(t)) >= 0.8 for t in texts)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    assert [r["doc_id"] for r in keep_one_of_each(docs).collect()] == [0]


def test_repeated_and_missing_keys(spark):
    draw = random.Random(6)
    one, other, third = (text_of(draw, 80) for _ in range(3))
    rows = [(1, one), (1, one), (2, other), (2, third), (None, other), (None, text_of(draw, 80)), ((1 << 60) + 1, third)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    found = sorted((r["doc_id"] or 0, r["class_id"] or 0, r["copies"]) for r in near_duplicates(docs).collect())
    assert found == [(0, 0, 1), (0, 2, 2), (1, 1, 2), (1, 1, 2), (2, 2, 2), (2, 2, 2), ((1 << 60) + 1, 2, 2)]
    kept = [tuple(r) for r in keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[3], rows[5]], key=str)


def test_join_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_prefixes_shorten_until_the_recall_is_reached():
    assert prefix_length(0.8, 0.5, trees=8, depth=8) > prefix_length(0.8, 0.999, trees=8, depth=8) >= 1


def test_edited_texts_and_neighbours(spark, texts):
    keys = random.Random(2).sample(range(10_000), len(texts))
    rows = sorted(zip(keys, texts))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    found = fingerprints.compare_with_edits(docs).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in found] == sorted(keys)
    for i, row in enumerate(found):
        text, after = rows[i][1] or "", rows[(i + 1) % len(rows)][1] or ""
        half = len(text) // 2
        changed = text[:len(text) - half] + after[:half]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert abs(row["near_edited"] - jaccard(shingles(text), shingles(changed))) < 0.2
        assert abs(row["near_next"] - jaccard(shingles(text), shingles(after))) < 0.2


def test_single_document_follows_itself(spark):
    row = fingerprints.compare_with_edits(spark.createDataFrame([(3, "a b c d e f g")], "doc_id bigint, text string")).collect()
    assert len(row) == 1 and row[0]["near_next"] == 1.0


def test_sketches_merge_and_estimate():
    draw = random.Random(3)
    a, b = text_of(draw, 3000), text_of(draw, 3000)
    whole, first, second = fingerprints.sketch_all(pa.array([a + " " + b, a, b]))
    assert (fingerprints.decode(fingerprints.encode(first)) == first).all()
    assert abs(fingerprints.distinct_shingles(first) / len(shingles(a)) - 1) < 0.3
    assert fingerprints.containment(first, whole) > 0.7 > 0.3 > fingerprints.containment(first, second)
    assert fingerprints.resemblance(fingerprints.merge(first, second), whole) > 0.95


def test_long_text_is_sketched_in_parts():
    data = np.frombuffer((text_of(random.Random(4), 700_000) + " " + "x" * 3_000_000 + " end").encode(), np.uint8)
    whole = fingerprints.sketch_all(pa.array([data.tobytes().decode()]))[0]
    length, fingerprints.SLICE_BYTES = fingerprints.SLICE_BYTES, 1 << 24
    try:
        assert (fingerprints.sketch_all(pa.array([data.tobytes().decode()]))[0] == whole).all()
    finally:
        fingerprints.SLICE_BYTES = length


def test_leaks_with_exchanged_values(spark):
    # Made-up benchmark questions and documents that quote them.
    item = "Yesterday Anna bought 12 pounds of apples and Anna paid 30 dollars for all of them at the market."
    benchmark = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (4, "")], "item_id int, text string")
    other = item.replace("Anna", "Maria").replace("12", "45").replace("pounds", "kg")
    docs = spark.createDataFrame([
        (1, f"Before. {item} After."), (2, f"Before. {other} After."),
        (3, other.replace("Maria paid", "Paula paid")), (4, None), (5, ""), (6, "Tiny item!"), (7, "a tiny item here"),
        (8, item[:40]), (9, "12 34 56 78 90 12 34 56 78 90 12 34 56 78")], "doc_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["exchanged"] for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1): False, (2, 1): True, (6, 2): False}
    assert {r["doc_id"] for r in remove_leaks(docs, benchmark).collect()} == {3, 4, 5, 7, 8, 9}


def test_leaks_with_one_edited_value_or_longer_names(spark):
    # Made-up benchmark questions and documents that quote them.
    copied = ("In the morning old Anna carried 12 baskets up the hill and then she sat down under a tree to rest for a while "
              "before the long way home with Anna as the last one in line.")
    named = "So then Anna gave her ball to the boy and Anna took his kite and then Anna ran off to the far end."
    benchmark = spark.createDataFrame([(1, copied), (2, named)], "item_id int, text string")
    docs = spark.createDataFrame([(1, copied.replace("with Anna", "with Paula")), (2, named.replace("Anna", "Mary Ann"))],
                                 "doc_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark).collect()} == {(1, 1), (2, 2)}


def test_leaks_of_short_items_and_items_full_of_numbers(spark):
    # Made-up benchmark questions and documents that quote them.
    items = ["Calculate 12 + 7 * 3 - 5 + 40 / 8 - 6 + 9 * 2 - 11 + 31", "Who painted the blue ceiling?", "Add 3 and 4 and 5 and 6 and 7"]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id int, text string")
    docs = spark.createDataFrame([*enumerate([f"Some words before. {i} And some words after it." for i in items]),
                                  (3, items[0].replace("12", "13").replace("40", "41")), (4, "Who painted the blue door?")],
                                 "doc_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark).collect()} == {(0, 0), (1, 1), (2, 2)}
