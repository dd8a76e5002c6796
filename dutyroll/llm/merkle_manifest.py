"""Merkle manifest of a dataset: one root digest, and for every document a proof that it belongs to it.

Each document is a leaf.  Within a source, in order of ids, every 16 neighbours
have a parent, up to one subroot per source; the subroots are joined in the same way
up to the root.  A digest is the SHA-256 of its inputs in a row, written in hex.

The proof of a document holds its siblings on every level.  Proofs of neighbours are
nearly the same, so documents are proved in runs: a run asks only for those nodes
that none of its own leaves can give, gets each of them once, works out the others
itself, and then writes the proofs of its documents.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyroll.llm.row_numbers import number_rows

FANOUT = 16
#: Leaves proved together.
RUN_LEAVES = FANOUT ** 3
#: Number of the tree that joins the sources.
TOP = -1
#: Columns that a leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document, each value with its length before it so that no two documents read alike."""
    def part(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, COVERED)), 256)


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level of all trees that have more than one node on this level."""
    children = F.array_sort(F.collect_list(F.struct("place", "digest")))
    return (nodes.where("width > 1")
            .groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("width") / FANOUT).alias("width"))
            .agg(F.max("level").alias("level"), F.array_join(F.transform(children, lambda c: c["digest"]), "").alias("family"))
            .select("tree", (F.col("level") + 1).alias("level"), "place", "width", F.sha2("family", 256).alias("digest")))


def _build_levels(lowest: DataFrame) -> DataFrame:
    """All nodes of the trees over ``lowest``, which is the first level; ``width`` counts the nodes of a level."""
    nodes, level = lowest, _parents(lowest).checkpoint()
    while not level.isEmpty():
        nodes, level = nodes.unionByName(level), _parents(level).checkpoint()
    return nodes


class Manifest(NamedTuple):
    #: One row per document: ``doc_id, received`` digest, and its node in the tree of its source.
    leaves: DataFrame
    #: All nodes as ``tree, level, place, width, digest``.
    nodes: DataFrame
    #: Number of sources, each with its own tree; the tree ``TOP`` joins them.
    sources: int
    #: None for an empty dataset.
    root: str | None


def build_manifest(documents: DataFrame, received: str = "text") -> Manifest:
    """The trees over ``documents`` (``doc_id, source, lang, n_chars, text``).

    ``received`` may name a column with the texts as they arrived elsewhere, to be proved
    against the manifest.  Documents without a source form a source of their own, which comes
    first.  Rows that share an id follow each other by their digests.
    """
    leaves = documents.select("doc_id", "source", leaf_digest().alias("digest"),
                              leaf_digest(text=F.col(received)).alias("received"))
    placed = number_rows(leaves, ["source"], ["doc_id", "digest", "received"], "place")
    sources = number_rows(placed.groupBy("source").agg(F.count(F.lit(1)).alias("width")), [], ["source"], "tree")
    trees = sources.select(F.col("source").alias("of"), "tree", "width")
    leaves = placed.join(trees, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "received", "tree", F.lit(0).alias("level"), "place", "width", "digest").checkpoint()
    nodes, n_sources = _build_levels(leaves.drop("doc_id", "received")), sources.count()
    subroots = nodes.where("width = 1").select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"),
                                               F.col("tree").alias("place"), F.lit(n_sources).cast("long").alias("width"), "digest")
    top = _build_levels(subroots)
    root = top.where("width = 1").first()
    return Manifest(leaves, nodes.unionByName(top), n_sources, root and root.digest)


def missing_nodes(first: int, last: int, width: int) -> list[tuple[int, int]]:
    """``(level, place)`` of the nodes that prove the leaves ``first`` to ``last`` and that they don't give themselves."""
    missing, level = [], 0
    while width > 1:
        begin, end = first - first % FANOUT, min(width, last - last % FANOUT + FANOUT)
        missing += [(level, place) for place in (*range(begin, first), *range(last + 1, end))]
        first, last, width, level = first // FANOUT, last // FANOUT, -(-width // FANOUT), level + 1
    return missing


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _climb(digests: dict[int, str], given: dict[tuple[int, int], str], width: int) -> list[dict[int, list[str]]]:
    """The families on each level above some neighbouring nodes, by the place of their parent.

    At the end ``digests`` holds the tree's highest node.
    """
    levels = []
    while width > 1:
        level = len(levels)
        digests.update((place, digest) for (at, place), digest in given.items() if at == level)
        families: dict[int, list[str]] = {}
        for place in sorted(digests):
            families.setdefault(place // FANOUT, []).append(digests[place])
        levels.append(families)
        digests.clear()
        digests.update((place, _digest("".join(family))) for place, family in families.items())
        width = -(-width // FANOUT)
    return levels


def _prove_run(leaves: pa.Table, fetched: pa.Table, n_sources: int) -> pa.Table:
    """Proofs of all documents of a run."""
    rows = leaves.to_pylist()
    given: dict[bool, dict] = {True: {}, False: {}}
    for node in fetched.to_pylist():
        given[node["of_tree"] == TOP][node["level"], node["place"]] = node["digest"]
    digests, tree = {row["place"]: row["digest"] for row in rows}, rows[0]["tree"]
    levels = _climb(digests, given[False], rows[0]["width"])
    subroot = digests[0]
    above = _climb({tree: subroot}, given[True], n_sources)

    def fold(digest: str, place: int, levels: list) -> tuple[str, list[str]]:
        """The highest digest above a node, and its siblings on the way."""
        siblings = []
        for families in levels:
            family, own = families[place // FANOUT], place % FANOUT
            siblings += family[:own] + family[own + 1:]
            digest, place = _digest("".join((*family[:own], digest, *family[own + 1:]))), place // FANOUT
        return digest, siblings

    _, last_siblings = fold(subroot, tree, above)
    proofs = []
    for row in rows:
        folded, siblings = fold(row["received"], row["place"], levels)
        proofs.append((subroot, _digest("".join(siblings + last_siblings)), fold(folded, tree, above)[0]))
    columns = [leaves["doc_id"], leaves["digest"], *map(pa.array, zip(*proofs))]
    return pa.table(columns, ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])


def prove_documents(manifest: Manifest) -> DataFrame:
    """The proof of every document, and whether what was received leads to the root.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    ``proof_sha256`` is the digest of all siblings, from the leaf up and from left to right.
    """
    n_sources = manifest.sources
    leaves = manifest.leaves.withColumn("run", F.floor(F.col("place") / RUN_LEAVES))

    @F.udf("array<struct<of_tree: long, level: int, place: long>>")
    def missing(tree, first, last, width):
        return ([(tree, *node) for node in missing_nodes(first, last, width)]
                + [(TOP, *node) for node in missing_nodes(tree, tree, n_sources)])

    runs = leaves.groupBy("tree", "run").agg(F.min("place").alias("first"), F.max("place").alias("last"),
                                             F.max("width").alias("width"))
    asked = runs.select(F.col("tree").alias("for_tree"), F.col("run").alias("for_run"), F.inline(missing("tree", "first", "last", "width")))
    nodes = manifest.nodes.select(F.col("tree").alias("of_tree"), "level", "place", "digest")
    fetched = asked.join(nodes, ["of_tree", "level", "place"])
    id_type = leaves.schema["doc_id"].dataType.simpleString()
    proofs = leaves.groupBy("tree", "run").cogroup(fetched.groupBy("for_tree", "for_run")).applyInArrow(
        lambda own, nodes: _prove_run(own, nodes, n_sources),
        f"doc_id {id_type}, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(manifest.root).cast("string")
    return proofs.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == root).alias("verified"))
