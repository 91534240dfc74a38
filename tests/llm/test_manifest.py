"""Merkle proofs against a tree built in one piece."""

import hashlib

from millrace.llm.manifest import verify


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grow(nodes):
    """The root of ``nodes`` and the siblings of each, level by level."""
    proofs = [[] for _ in nodes]
    level = [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 16):
            run = level[start:start + 16]
            for node, below in run:
                for i in below:
                    proofs[i].append([other for other, members in run if members is not below])
            above.append((digest(*[node for node, _ in run]), [i for _, below in run for i in below]))
        level = above
    return level[0][0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], leaf(row[:5])))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: grow([node for _, node in sorted(groups[g])]) for g in order}
    root, upper = grow([trees[g][0] for g in order])
    return {key: (node, trees[g][0], root, digest(*[s for level in proof + top for s in level]))
            for g, top in zip(order, upper) for (key, node), proof in zip(sorted(groups[g]), trees[g][1])}


def check(spark, rows):
    """``rows``: doc_id, source, lang, n_chars, text and the text as received."""
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string, root string")
    found = {r["doc_id"]: r for r in verify(docs, received={"text": "root"}).collect()}
    want = expected(rows)
    assert {k: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for k, r in found.items()} == want
    for row in rows:
        intact = row[4] == row[5]
        result = found[row[0]]
        assert result["verified"] == intact and (result["folded_root"] == result["root"]) == intact


def test_groups_of_any_size(spark):
    # One group needs more than one block, others hold 17, 16, 2 and single rows.
    sizes = {"hot": 4200, "é": 17, "z": 16, None: 2, "": 1, "a": 1}
    rows, key = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            key += 1
            text = None if key % 50 == 0 else "" if key % 50 == 1 else f"Text {key} ü"
            rows.append((key * 7 % 10007, source, None if key % 3 else "en", key, text, text + "!" if text and key % 11 == 0 else text))
    check(spark, rows)


def test_single_rows(spark):
    check(spark, [(1, "a", None, None, "x", "x")])
    check(spark, [(1, "a", None, None, "x", "x"), (2, "b", None, 3, "y", "Y")])


def test_equal_rows_and_keys_are_all_kept(spark):
    rows = [(1, "a", "x")] * 3 + [(1, "a", "y"), (None, "a", "z")]
    found = verify(spark.createDataFrame(rows, "doc_id bigint, source string, text string"), ("doc_id", "text")).collect()
    assert len(found) == 5 and all(r["verified"] for r in found) and len({r["leaf"] for r in found}) == 3


def test_empty_table(spark):
    assert verify(spark.createDataFrame([], "doc_id bigint, source string, lang string, n_chars bigint, text string")).collect() == []
