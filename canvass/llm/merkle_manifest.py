"""A Merkle manifest: one root hash for a dataset, and for each document a short proof of belonging to it.

Each source's documents are leaves in the order of their ids, and every 16
neighbours have one parent, up to a single node. The sources' top nodes are in
turn the leaves of one more tree, whose top is the root.

A node is labelled with the interval of leaf ranks that it covers, so no tree
has to be walked. A node's ancestor on a given level is the one whose interval
contains its own; as intervals of a level are equally long, their starts are
equal join keys, and no key meets more than 16 nodes. Within a parent, the
siblings are the parent's interval less the node's own.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import read_table
from canvass.operators.ranking import distributed_row_number
from canvass.sources.storage import stage

CHILDREN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before: string, after: string>>"


def record_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256, as lowercase hex, of a row's fields, each written as its length in bytes, a colon and its value, or as ``-`` if NULL."""
    values = [F.col(name).cast("string") for name in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _parents(nodes: DataFrame, span: int) -> DataFrame:
    """Nodes that cover ``span`` leaves each, the last one of a tree perhaps fewer, with their children in order."""
    start = (F.col("lo") - F.col("lo") % span).alias("start")
    groups = nodes.groupBy("tree", "size", start).agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
    return groups.select(
        "tree", "size", F.col("start").alias("lo"), F.least(F.col("start") + span, "size").alias("hi"),
        F.sha2(_joined(F.col("children")), 256).alias("digest"), "children",
    )


def _step(children: Column, lo: Column, hi: Column) -> Column:
    """One step of a path: what stands before and after the child that covers ``lo`` up to ``hi``."""
    return F.struct(
        _joined(F.filter(children, lambda c: c["hi"] <= lo)).alias("before"), _joined(F.filter(children, lambda c: c["lo"] >= hi)).alias("after")
    )


def _runs(leaves: DataFrame) -> DataFrame:
    """The lowest parents, ``(tree, lo, children, path, top)``: ``path`` leads from a parent up to ``top``, its tree's single node.

    Takes leaves ``(tree, lo, digest)``, ``lo`` being the rank from 0. A tree of
    one leaf has that leaf as its top; its run then holds no children.
    """
    # Written first: Spark then knows how small it is and need not deal all leaves of a source to one task.
    sizes = stage(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "merkle_sizes")
    nodes = leaves.join(sizes, "tree").withColumn("hi", F.col("lo") + 1)
    single = nodes.where("size = 1").select("tree", "lo", F.expr("cast(null as array<struct<lo: bigint, hi: bigint, digest: string>>)").alias("children"),
                                            F.expr(f"cast(array() as {_PATH})").alias("path"), F.col("digest").alias("top"))
    levels = [stage(_parents(nodes.where("size > 1"), CHILDREN), "merkle_level")]
    span, most = CHILDREN, levels[0].agg(F.max("size")).first()[0] or 0
    while span < most:
        span *= CHILDREN
        levels.append(stage(_parents(levels[-1].where("hi - lo < size"), span), "merkle_level"))

    # From the top down, each level takes its ancestors' path from the level above.
    placed = None
    for level in reversed(levels):
        tops = level.where("hi - lo = size").select("tree", "lo", "hi", "children", F.expr(f"cast(array() as {_PATH})").alias("path"), F.col("digest").alias("top"))
        if placed is None:
            placed = tops
        else:
            node, above = level.where("hi - lo < size").alias("node"), placed.alias("above")
            start = F.col("node.lo") - F.col("node.lo") % span
            contained = (F.col("node.tree") == F.col("above.tree")) & (start == F.col("above.lo")) & (F.col("node.hi") <= F.col("above.hi"))
            step = _step(F.col("above.children"), F.col("node.lo"), F.col("node.hi"))
            within = node.join(above, contained).select("node.tree", "node.lo", "node.hi", "node.children", F.concat(F.array(step), "above.path").alias("path"), "above.top")
            placed = tops.unionByName(within)
            span //= CHILDREN
    return single.unionByName(placed.drop("hi"))


class Manifest(NamedTuple):
    """``leaves``: each document's place and digest. ``runs``: for 16 neighbouring leaves, their digests and the shared way to the root."""

    leaves: DataFrame
    runs: DataFrame


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> Manifest:
    """The manifest of all rows of ``docs``.

    Sources are ordered by their bytes, NULL first; within a source, documents
    by doc_id, NULL first, and rows that share a doc_id by their digest. An
    empty table has an empty manifest. Columns other than ``fields`` are not
    covered.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = stage(docs.select("doc_id", tree.alias("tree"), record_digest(fields).alias("digest")), "merkle_leaves")
    ranked = distributed_row_number(leaves, ["tree"], [F.col("doc_id").asc_nulls_first(), F.col("digest")], "lo", dtype="long")
    ranked = stage(ranked.withColumn("lo", F.col("lo") - 1), "merkle_leaves")
    runs = stage(_runs(ranked.drop("doc_id")), "merkle_runs")

    subroots = runs.groupBy("tree").agg(F.first("top").alias("digest"))
    order = distributed_row_number(subroots.withColumn("all", F.lit("")), ["all"], [F.col("tree")], "lo", dtype="long")
    order = stage(order.select(F.col("tree").alias("source_tree"), F.col("all").alias("tree"), (F.col("lo") - 1).alias("lo"), "digest"), "merkle_sources")
    sources = _with_path(order, _runs(order.drop("source_tree"))).select(F.col("source_tree").alias("tree"), F.col("path").alias("upper"), F.col("top").alias("root"))
    runs = runs.join(sources, "tree").select("tree", "lo", "children", F.concat("path", "upper").alias("path"), F.col("top").alias("subroot"), "root")
    return Manifest(ranked, stage(runs, "merkle_runs"))


def _with_path(leaves: DataFrame, runs: DataFrame) -> DataFrame:
    """``leaves`` with the whole ``path`` from leaf to top, and the other columns of their run."""
    leaf, run = leaves.alias("leaf"), runs.alias("run")
    contained = (F.col("leaf.tree") == F.col("run.tree")) & (F.col("leaf.lo") - F.col("leaf.lo") % CHILDREN == F.col("run.lo"))
    own = F.when(F.col("run.children").isNotNull(), F.array(_step(F.col("run.children"), F.col("leaf.lo"), F.col("leaf.lo") + 1)))
    path = F.concat(F.coalesce(own, F.expr(f"cast(array() as {_PATH})")), "run.path").alias("path")
    others = [f"run.{c}" for c in runs.columns if c not in ("tree", "lo", "children", "path")]
    return leaf.join(run, contained, "left").select("leaf.*", path, *others)


def verify(received: DataFrame, manifest: Manifest, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """One row for each row of ``received``: its proof, and whether it leads to the manifest's root.

    * ``leaf``, ``subroot``, ``root``: the listed digests on the way up.
    * ``proof_sha256``: SHA-256 of all sibling digests on that way, in order.
    * ``folded_root``: the root worked out from the received row and those siblings.
    * ``verified``: whether the two roots are equal.

    Documents are looked up by doc_id, NULL being an id like any other. Of
    several listed rows with one doc_id the first stands for all of them. A
    doc_id that is not listed has NULL digests and is not verified.
    """
    first = manifest.leaves.groupBy("doc_id").agg(F.min(F.struct("tree", "lo", "digest")).alias("listed"))
    now = received.select("doc_id", record_digest(fields).alias("found")).alias("now")
    found = now.join(first.alias("first"), F.col("now.doc_id").eqNullSafe(F.col("first.doc_id")), "left")
    found = found.select("now.doc_id", "found", F.col("listed.tree").alias("tree"), F.col("listed.lo").alias("lo"), F.col("listed.digest").alias("leaf"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    folded = F.aggregate("path", F.col("found"), lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
    listed = F.col("leaf").isNotNull()
    proofs = _with_path(found, manifest.runs).select(
        "doc_id", "leaf", "subroot", "root", F.when(listed, F.sha2(siblings, 256)).alias("proof_sha256"), F.when(listed, folded).alias("folded_root")
    )
    return proofs.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def verified_documents(spark, data_dir: str) -> DataFrame:
    """Every document's proof against the manifest of the documents table."""
    docs = read_table(spark, data_dir, "documents")
    return verify(docs, build_manifest(docs))
