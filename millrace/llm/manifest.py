"""A Merkle manifest of a dataset: every row gets a proof that leads to one root digest.

The rows of each group form a tree in key order: 16 neighbours at a time become one node until a single
one is left, and the groups' roots form a last tree in the same way. A tree grows by appending nodes. An
open run of up to 16 keeps the witnesses of all leaves below it, and as soon as its last sibling is
complete, each witness is extended by the siblings of its own node.

One task appends the nodes of one aligned block of 4096. The roots of the blocks are appended the same way
in the next pass, and so on up to the root. The way back hands every block the witness of its own root, so
that no task, group or the driver ever holds a whole tree, however large a group is.

A digest is the lower-case hexadecimal SHA-256 of its inputs' text. A leaf covers every listed column: ``-``
for NULL, else the value's length in UTF-8 bytes, a colon and the value. Rows with equal keys are ordered by
their digests. An empty table has no root and no rows.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.ranking import global_positions
from millrace.session import scratch_folder

FAN = 16
BLOCK_LEVELS = 3
BLOCK = FAN ** BLOCK_LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "tree string, place bigint, size bigint, digest string"
WITNESSES = "tree string, place bigint, top string, left array<string>, right array<string>"


def leaf_digest(columns: list[str]) -> Column:
    """The digest of a row's values."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))

    return F.sha2(F.concat(*map(part, columns)), 256)


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


class OpenTree:
    """Nodes appended from left to right, with the witnesses of everything below them."""

    def __init__(self, levels: int):
        self.runs: list[list] = [[] for _ in range(levels)]
        self.root: str | None = None

    def append(self, node: str, witnesses: list[list], level: int = 0) -> None:
        """Add a complete node; ``witnesses`` hold the (left, right) siblings per level of each leaf below it."""
        if level == len(self.runs):
            self.root = node
            return
        self.runs[level].append((node, witnesses))
        if len(self.runs[level]) == FAN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        nodes = [node for node, _ in run]
        below = []
        for at, (_, witnesses) in enumerate(run):
            step = "".join(nodes[:at]), "".join(nodes[at + 1:])
            for witness in witnesses:
                witness.append(step)
            below += witnesses
        self.append(digest(*nodes), below, level + 1)

    def close(self) -> str:
        """Complete the runs that are still open; returns the root."""
        for level in range(len(self.runs)):
            if self.runs[level]:
                self._complete(level)
        return self.root


def block_levels(size: int) -> int:
    """The levels that a block of a tree with ``size`` nodes adds."""
    levels = 0
    while size > 1 and levels < BLOCK_LEVELS:
        size, levels = -(-size // FAN), levels + 1
    return levels


def _grow(nodes: pa.Table) -> tuple[pa.Table, list[list], str]:
    """One block's nodes in order, their witnesses within the block, and its root."""
    nodes = nodes.sort_by("place")
    tree = OpenTree(block_levels(nodes["size"][0].as_py()))
    witnesses: list[list] = [[] for _ in range(len(nodes))]
    for node, witness in zip(nodes["digest"].to_pylist(), witnesses):
        tree.append(node, [witness])
    return nodes, witnesses, tree.close()


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def block_roots(nodes: DataFrame) -> DataFrame:
    """The root of every block of ``nodes``, placed as nodes of the next pass."""
    def run(block: pa.Table) -> pa.Table:
        size, place = block["size"][0].as_py(), block["place"][0].as_py() // BLOCK
        return pa.table({"tree": block["tree"][:1], "place": [place], "size": [-(-size // BLOCK)], "digest": [_grow(block)[2]]})

    return nodes.select("tree", "place", "size", "digest").groupBy("tree", _block()).applyInArrow(run, NODES)


def passes(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """``nodes`` and the block roots of each further pass, until every tree has a single one."""
    spark = nodes.sparkSession
    found = [nodes]
    while (found[-1].agg(F.max("size")).first()[0] or 0) > 1:
        path = f"{folder}/pass={len(found)}"
        block_roots(found[-1]).write.parquet(path)
        found.append(spark.read.schema(NODES).parquet(path))
    return found


def witnesses_below(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The witness of every node, given those of the block roots ``above``."""
    def run(block: pa.Table, root: pa.Table) -> pa.Table:
        block, inner, _ = _grow(block)
        left, right = root["left"][0].as_py(), root["right"][0].as_py()
        return pa.table({"tree": block["tree"], "place": block["place"], "top": [root["top"][0].as_py()] * len(block),
                         "left": pa.array([[a for a, _ in w] + left for w in inner], pa.list_(pa.string())),
                         "right": pa.array([[b for _, b in w] + right for w in inner], pa.list_(pa.string()))})

    blocks = nodes.select("tree", "place", "size", "digest").groupBy("tree", _block())
    return blocks.cogroup(above.groupBy("tree", F.col("place").alias("block"))).applyInArrow(run, WITNESSES)


def fold(node: str, steps: list[tuple[str, str]]) -> str:
    """The root that a node leads to with the given siblings."""
    for left, right in steps:
        node = digest(left, node, right)
    return node


def proofs(leaves: DataFrame, above: DataFrame, root: str, key_type: str) -> DataFrame:
    """Each leaf with its subroot, the digest of its siblings and the root that its received copy leads to."""
    schema = (f"key {key_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
              "proof array<struct<left: string, right: string>>")
    steps_type = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))

    def run(block: pa.Table, upper: pa.Table) -> pa.Table:
        block, inner, _ = _grow(block)
        rest = list(zip(upper["left"][0].as_py(), upper["right"][0].as_py()))
        steps = [witness + rest for witness in inner]
        return pa.table({
            "key": block["key"], "leaf": block["digest"], "subroot": [upper["top"][0].as_py()] * len(block), "root": [root] * len(block),
            "proof_sha256": [digest(*[side for step in s for side in step]) for s in steps],
            "folded_root": [fold(node, s) for node, s in zip(block["received"].to_pylist(), steps)],
            "proof": pa.array([[{"left": a, "right": b} for a, b in s] for s in steps], steps_type)})

    blocks = leaves.groupBy("tree", _block())
    return blocks.cogroup(above.groupBy("tree", F.col("place").alias("block"))).applyInArrow(run, schema)


def verify(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, key: str = "doc_id", group: str = "source",
           received: dict[str, str] | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy of every row against it.

    ``received`` maps columns to others that hold the values received for them; the rest arrived unchanged.
    Returns key, leaf, subroot, root, proof_sha256 (the digest of all siblings from the leaf up), folded_root
    (where the received copy leads), verified (whether that is the root) and proof (the siblings themselves,
    left and right of the row's node on each level).
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "manifest")
    arrived = [(received or {}).get(c, c) for c in columns]
    # A group without a name comes first, and names are compared by their bytes.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf_digest(list(columns)).alias("digest"),
                       leaf_digest(arrived).alias("received"))
    placed = global_positions(rows, [F.col("tree"), F.col("key"), F.col("digest"), F.col("received")])
    groups = placed.groupBy("tree").agg(F.min("_pos").alias("first"), F.count(F.lit(1)).alias("size"))
    (placed.join(groups, "tree").select("tree", (F.col("_pos") - F.col("first")).alias("place"), "size", "digest", "key", "received")
     .write.parquet(f"{folder}/leaves"))
    leaves = spark.read.parquet(f"{folder}/leaves")

    trees = passes(leaves, f"{folder}/groups")
    placed = global_positions(trees[-1].select("tree", "digest"), [F.col("tree")])
    placed.select("tree", F.col("_pos").alias("place"), F.col("_total").alias("size"), "digest").write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots")
    forest = passes(subroots.withColumn("tree", F.lit("")), f"{folder}/forest")
    top = forest[-1].select("digest").first()
    root = top[0] if top else ""

    nothing = F.array().cast("array<string>")
    above = forest[-1].select("tree", "place", F.lit("").alias("top"), nothing.alias("left"), nothing.alias("right"))
    for nodes in reversed(forest[:-1]):
        above = witnesses_below(nodes, above)
    above = (above.select("place", "left", "right").join(subroots, "place")
             .select("tree", F.lit(0).cast("bigint").alias("place"), F.col("digest").alias("top"), "left", "right"))
    for nodes in reversed(trees[1:-1]):
        above = witnesses_below(nodes, above)
    found = proofs(leaves, above, root, dict(rows.dtypes)["key"])
    return found.select(F.col("key").alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"), "proof")
