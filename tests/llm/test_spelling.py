"""Spelling variants against a brute-force comparison of all words."""

import random

import pytest

from millrace.llm.spelling import group_variants


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, dominance=10):
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= dominance * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.fixture(scope="module")
def counts():
    """Made-up words of few letters, so many differ by one; some are long, some have accents."""
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(7, 9))): rng.choice([2, 3, 25, 400]) for _ in range(250)}
    long = "".join(rng.choices("abcdefgh", k=400))
    words |= {long: 2, long[:399]: 30, long[:200] + "z" + long[201:]: 5, "a" * 7: 2, "a" * 8: 21, "a" * 9: 2500}
    return words


def test_matches_brute_force(spark, counts):
    rows = [(" ".join([word] * n),) for word, n in counts.items()] + [(None,), ("",), ("1 2 - short once-onlyword",)]
    found = group_variants(spark.createDataFrame(rows, "text string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r["word"]: tuple(r)[1:] for r in found.collect()} == expected(counts)


def test_only_plain_capitals_are_lowered(spark):
    docs = spark.createDataFrame([("ÉCLAIRS Éclairs, ÉclairS\néclairs éclairs", 1)], "text string, word int")
    found = {r["word"]: r["n_near"] for r in group_variants(docs).collect()}
    assert found == {"Éclairs": 1, "éclairs": 1}


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
    assert group_variants(spark.createDataFrame([], "text string")).collect() == []
