"""A Merkle manifest of a document collection, with a proof for every document.

Every document is a leaf. The leaves of a language, in doc_id order, form a tree whose nodes
have up to eight children; the language roots, in order, form another on top of them.

Nodes are appended to a tree one by one. Each open subtree keeps the leaves below it, whose
witnesses are still partial. When the last sibling of a run arrives, every witness below grows
by one step and the run's digest is appended a level higher. Blocks of 512 leaves are built
this way in parallel; their roots are appends to the next stage, and so on up to one root.
On the way back down each witness is extended by that of its block.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.llm.labelling import fold
from edgetally.llm.numbering import number_rows
from edgetally.session import ensure_checkpoint_dir
from edgetally.sources.tables import read_table

RUN = 8
BLOCK_LEVELS = 3
BLOCK = RUN ** BLOCK_LEVELS


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class GrowingTree:
    """A tree that grows by appends; ``steps[i]`` is the witness of node i so far.

    A step holds the siblings to the left and to the right, as joined digests.
    """

    def __init__(self):
        self.steps: list[list[tuple[str, str]]] = []
        self.open: list[list[tuple[str, list[int]]]] = [[]]

    def append(self, node: str) -> None:
        self.steps.append([])
        self._add(0, node, [len(self.steps) - 1])

    def close(self, levels: int) -> str:
        """Complete the runs that are still open, ``levels`` levels high; returns the root."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]

    def _add(self, level: int, node: str, below: list[int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((node, below))
        if len(self.open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        nodes = [node for node, _ in run]
        for place, (_, below) in enumerate(run):
            step = "".join(nodes[:place]), "".join(nodes[place + 1:])
            for leaf in below:
                self.steps[leaf].append(step)
        self._add(level + 1, digest("".join(nodes)), [leaf for _, below in run for leaf in below])


def grow_block(block: int, nodes: list[str]) -> tuple[GrowingTree, str]:
    """Append the nodes of one block. Only a tree's sole block may end below full height."""
    levels, width = 0, 1
    while width < len(nodes) or (block and levels < BLOCK_LEVELS):
        levels, width = levels + 1, width * RUN
    tree = GrowingTree()
    for node in nodes:
        tree.append(node)
    return tree, tree.close(levels)


def fold_up(node: str, witness: str) -> str:
    """The root that a leaf and a witness (steps ``left|right`` parted by spaces) lead to."""
    for step in witness.split():
        left, right = step.split("|")
        node = digest(left + node + right)
    return node


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK).cast("long"))


def climb(nodes: DataFrame) -> list[DataFrame]:
    """All stages of the trees, from ``tree, place, node`` to one root per tree.

    Each stage has one row for every 512 of the stage below.
    """
    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        block = table["block"][0].as_py()
        return pa.table({"tree": table["tree"][:1], "place": pa.array([block], pa.int64()),
                         "node": [grow_block(block, table["node"].to_pylist())[1]]})

    stages = [nodes]
    while True:
        stages.append(_blocks(stages[-1].select("tree", "place", "node")).groupBy("tree", "block")
                      .applyInArrow(root, "tree string, place bigint, node string").checkpoint())
        if stages[-1].where("place > 0").isEmpty():
            return stages


def _witnesses(nodes: pa.Table, above: pa.Table) -> list[str]:
    """Witnesses of a block's nodes, in order, each extended by the block's own."""
    tree, _ = grow_block(nodes["block"][0].as_py(), nodes["node"].to_pylist())
    rest = above["witness"][0].as_py()
    return [" ".join([*(f"{left}|{right}" for left, right in steps), rest]).strip() for steps in tree.steps]


def descend(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """Witnesses one stage above the leaves, from those of the trees' roots.

    ``above`` and the result have tree, place, witness, subroot and root.
    """
    def extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        same = lambda name: pa.array([above[name][0].as_py()] * len(nodes), pa.string())
        return pa.table({"tree": nodes["tree"], "place": nodes["place"], "witness": _witnesses(nodes, above),
                         "subroot": same("subroot"), "root": same("root")})

    for nodes in reversed(stages[1:-1]):
        above = (_blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(
            extend, "tree string, place bigint, witness string, subroot string, root string"))
    return above


def leaf_node(text: Column) -> Column:
    """Digest of a document: each field as its byte count, a colon and the value, or ``-`` if null."""
    fields = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars")] + [text]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-"))
                             for f in fields]), 256)


def prove_documents(docs: DataFrame, found_text: Column | None = None, with_witness: bool = False) -> DataFrame:
    """Build the manifest of ``docs`` and check every document, as found later, against it.

    ``found_text`` is a document's text in the copy to be checked; by default the text itself.
    Returns doc_id, leaf, subroot (of the language), root, proof_sha256 (of the joined sibling
    digests from leaf to root), folded_root (from the found document and the witness) and
    verified (it is the root), and the witness itself if asked for.

    A null language is a tree of its own, before all others. Null fields differ from empty
    ones. Rows that repeat a doc_id are leaves of their own, in the order of their digests.
    Null ids come first. An empty table gives no rows. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col("text")
    leaves = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
                         leaf_node(text).alias("node"),
                         leaf_node(text if found_text is None else found_text).alias("found")).checkpoint()
    stages = climb(number_rows(leaves, ["tree"], ["doc_id", "node"], "place"))
    subroots = stages[-1].select(F.lit("").alias("all"), F.col("tree").alias("below"), "node")
    languages = number_rows(subroots, ["all"], ["below"], "place").withColumnRenamed("all", "tree").checkpoint()
    top = climb(languages)
    roots = top[-1].select("tree", "place", F.lit("").alias("witness"), F.lit("").alias("subroot"),
                           F.col("node").alias("root"))

    def extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        return pa.table({"tree": nodes["below"], "place": pa.array([0] * len(nodes), pa.int64()),
                         "witness": _witnesses(nodes, above), "subroot": nodes["node"],
                         "root": pa.array([above["root"][0].as_py()] * len(nodes), pa.string())})

    def check(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        subroot, root = above["subroot"][0].as_py(), above["root"][0].as_py()
        witnesses = _witnesses(nodes, above)
        folded = [fold_up(found, witness) for found, witness in zip(nodes["found"].to_pylist(), witnesses)]
        out = {"doc_id": nodes["doc_id"], "leaf": nodes["node"], "subroot": [subroot] * len(nodes),
               "root": [root] * len(nodes),
               "proof_sha256": [digest(w.replace("|", "").replace(" ", "")) for w in witnesses],
               "folded_root": folded, "verified": [node == root for node in folded]}
        return pa.table(out | ({"witness": witnesses} if with_witness else {}))

    above = (_blocks(languages).groupBy("tree", "block").cogroup(descend(top, roots).groupBy("tree", "place"))
             .applyInArrow(extend, "tree string, place bigint, witness string, subroot string, root string"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (_blocks(stages[0]).groupBy("tree", "block").cogroup(descend(stages, above).groupBy("tree", "place"))
            .applyInArrow(check, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, "
                                 "folded_root string, verified boolean" + ", witness string" * with_witness))


def audited_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every third text lost its capitals."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate("text", capitals, capitals.lower())
    return prove_documents(read_table(spark, tables_dir, "documents"),
                           F.when(fold(3) == 0, lowered).otherwise(F.col("text")))
