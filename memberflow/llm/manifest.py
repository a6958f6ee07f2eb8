"""A Merkle manifest of a dataset: one root hash for all documents, and for
each document the proof that it belongs to it.

Every group of documents (a source, say) is a tree whose leaves are the
documents in the order of their ids, and the groups' roots are the leaves of the
tree above. Three neighbouring nodes become one until a single node is left.

A leaf's place in its tree is looked up, not sorted for. The ids of each group
form a bitmap, kept as its non-empty 64-bit words, under a directory of
population counts: a rank query adds the ids before the leaf's word to the bits
below it in that word. Places are gapless, so the nodes of a stretch of places
fill an array slot by slot, and one task reduces a stretch by seven levels. A
group of any size is spread over many tasks that way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberflow.llm.tables import numbered, stored

FAN_IN = 3
DIRECTORY_BITS = 16             # entries of one directory page, as a power of two

PROOF = "array<struct<before:binary,after:binary>>"


def leaf_hash(fields: Sequence[str]) -> Column:
    """SHA-256 (lower-case hex) over the fields: each is its length in bytes,
    a colon and its value, or ``-`` where it is null."""
    text = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text)), 256)


# --- places ----------------------------------------------------------------------------------

def _before(counts: DataFrame, highest: int) -> DataFrame:
    """(tree, entry, before): the sum of ``n`` over all smaller entries of the
    tree. Entries go from 0 to ``highest``. Each page of entries is summed by
    itself, and the pages are the entries of the directory above."""
    page = F.shiftright("entry", DIRECTORY_BITS)
    within = Window.partitionBy("tree", "page").orderBy("entry")
    inside = counts.withColumn("page", page).withColumn("before", F.sum("n").over(within) - F.col("n"))
    if highest < 1 << DIRECTORY_BITS:
        return inside.select("tree", "entry", "before")
    pages = counts.groupBy("tree", page.alias("entry")).agg(F.sum("n").alias("n"))
    above = _before(pages, highest >> DIRECTORY_BITS).select(
        "tree", F.col("entry").alias("page"), F.col("before").alias("above"))
    return inside.join(above, ["tree", "page"]).select("tree", "entry", (F.col("before") + F.col("above")).alias("before"))


def with_places(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, ...; ids are distinct within a tree) with
    ``place``, the number of smaller ids in the tree."""
    low, high = (x >> 6 for x in leaves.agg(F.coalesce(F.min("id"), F.lit(0)), F.coalesce(F.max("id"), F.lit(0))).first())
    word, bit = F.shiftright("id", 6) - low, F.col("id").bitwiseAND(63).cast("int")
    shifted = lambda x: F.call_function("shiftleft", F.lit(x).cast("long"), bit)
    bitmap = stored(leaves.groupBy("tree", word.alias("entry")).agg(F.bit_or(shifted(1)).alias("bits"))
                    .withColumn("n", F.bit_count("bits").cast("long")), "id-bitmaps")
    ranks = bitmap.select("tree", "entry", "bits").join(_before(bitmap, high - low), ["tree", "entry"])
    below = F.bitwise_not(shifted(-1))      # all bits under the leaf's own
    return (leaves.withColumn("entry", word).join(ranks, ["tree", "entry"])
            .withColumn("place", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below)))
            .drop("entry", "bits", "before"))


# --- hashing ---------------------------------------------------------------------------------

def _levels(group: pa.Table, levels: int) -> list[list[bytes]]:
    """Nodes of a stretch level by level, from those in ``group`` to the last."""
    place, stretch = group.column("place").to_numpy(), FAN_IN**levels
    nodes = [b""] * len(place)
    for slot, node in zip((place % stretch).tolist(), group.column("node").to_pylist(), strict=True):
        nodes[slot] = node
    out = [nodes]
    # The first stretch is a whole tree if it isn't full; all others have neighbours above.
    while len(out[-1]) > 1 if place[0] < stretch else len(out) <= levels:
        now = out[-1]
        # Digests are hashed as hexadecimal text.
        out.append([hashlib.sha256(b"".join(now[i:i + FAN_IN]).hex().encode()).digest()
                    for i in range(0, len(now), FAN_IN)])
    return out


def _reduce(group: pa.Table, levels: int) -> pa.Table:
    place = group.column("place")[0].as_py() // FAN_IN**levels
    return pa.table({"tree": group.column("tree")[:1], "place": pa.array([place]),
                     "node": pa.array([_levels(group, levels)[-1][0]])})


def _prove(group: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The proof of each node up to the root, given that of the stretch."""
    steps = []
    for nodes in _levels(group, levels)[:-1]:
        runs = [nodes[i:i + FAN_IN] for i in range(0, len(nodes), FAN_IN)]
        steps.append([(b"".join(run[:k]), b"".join(run[k + 1:])) for run in runs for k in range(len(run))])
    rest = [(s["before"], s["after"]) for s in above.column("proof")[0].as_py()]
    proofs = []
    for slot in (group.column("place").to_numpy() % FAN_IN**levels).tolist():
        proof = []
        for step in steps:
            proof.append(step[slot])
            slot //= FAN_IN
        proofs.append(proof + rest)
    flat = [s for proof in proofs for s in proof]
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in proofs])]).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array([s[0] for s in flat], pa.binary()), pa.array([s[1] for s in flat], pa.binary())],
                                       names=["before", "after"])
    subroot = pa.repeat(above.column("subroot")[0], group.num_rows)
    return pa.table({"tree": group.column("tree"), "id": group.column("id"), "node": group.column("node"),
                     "subroot": subroot, "proof": pa.ListArray.from_arrays(pa.array(offsets), pairs)})


def _stretch(levels: int) -> Column:
    return F.floor(F.col("place") / FAN_IN**levels).alias("stretch")


def _climb(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The tables of nodes (tree, id, place, node) that stretches are reduced
    to, from the leaves to one node per tree."""
    tables = [stored(leaves.select("tree", "id", "place", "node"), "manifest-nodes")]
    while len(tables) == 1 or tables[-1].where("place > 0").limit(1).count():
        reduced = tables[-1].groupBy("tree", _stretch(levels)).applyInArrow(
            lambda group: _reduce(group, levels), "tree string, place long, node binary")
        tables.append(stored(reduced.select("tree", F.col("place").alias("id"), "place", "node"), "manifest-nodes"))
    return tables


def _descend(tables: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """(tree, id, node, subroot, proof) of the leaves, from ``tops`` (tree,
    id, subroot, proof), which proves the last node of each tree."""
    above = tops
    for nodes in reversed(tables[:-1]):
        above = (nodes.select("*", _stretch(levels)).groupBy("tree", "stretch")
                 .cogroup(above.withColumnRenamed("id", "stretch").groupBy("tree", "stretch"))
                 .applyInArrow(lambda group, top: _prove(group, top, levels),
                               f"tree string, id long, node binary, subroot binary, proof {PROOF}"))
    return above


def build_manifest(docs: DataFrame, fields: Sequence[str], group_col: str = "source", id_col: str = "doc_id",
                   levels: int = 7) -> DataFrame:
    """(tree, id, leaf, subroot, root, proof), a row per group and id of ``docs``.

    Leaves hash ``fields``. ``tree`` names the group: ``=`` and its value, or
    ``-`` for null, so that groups sort with null first and then by their bytes.
    ``proof`` holds, for each level up to ``root``, the hashes before and after
    the node on the way. A group lists each id once: if rows repeat it, the
    smallest of their hashes becomes the leaf, so that equal rows share it and
    differing ones fail ``verify``. Null ids count as the smallest number.
    A task works on 3**``levels`` nodes at a time, which changes no result.
    A table without rows has an empty manifest. Columns that are not named are
    not read.
    """
    leaves = stored(_keyed(docs, fields, group_col, id_col).groupBy("tree", "id")
                    .agg(F.min("leaf").alias("leaf")).withColumn("node", F.unhex("leaf")).drop("leaf"), "manifest-leaves")
    tables = _climb(with_places(leaves), levels)
    groups = numbered(tables[-1].select(F.col("tree").alias("grp"), "node"), "grp", name="id")
    summit = _climb(groups.select(F.lit("").alias("tree"), "id", (F.col("id") - 1).alias("place"), "node"), levels)
    root = summit[-1].select("node").first()
    whole = summit[-1].select("tree", "id", F.col("node").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    tops = _descend(summit, whole, levels).join(groups.select("id", "grp"), "id").select(
        F.col("grp").alias("tree"), F.lit(0).cast("long").alias("id"), F.col("node").alias("subroot"), "proof")
    text = lambda c: F.lower(F.hex(c))
    return _descend(tables, tops, levels).select(
        "tree", "id", text("node").alias("leaf"), text("subroot").alias("subroot"),
        F.lit(root and root[0].hex()).alias("root"), "proof")


def _keyed(docs: DataFrame, fields: Sequence[str], group_col: str, id_col: str) -> DataFrame:
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    return docs.select(group.alias("tree"), F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("id"),
                       F.col(id_col).cast("long").alias("doc_id"), leaf_hash(fields).alias("leaf"))


def proof_siblings(proof: Column) -> Column:
    """The hashes of a proof as one text, level by level from left to right."""
    return F.lower(F.hex(F.aggregate(proof, F.lit(b""), lambda s, p: F.concat(s, p["before"], p["after"]))))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf gives with a proof."""
    text = lambda c: F.lower(F.hex(c))
    return F.aggregate(proof, leaf, lambda node, p: F.sha2(F.concat(text(p["before"]), node, text(p["after"])), 256))


def verify(docs: DataFrame, manifest: DataFrame, fields: Sequence[str], group_col: str = "source",
           id_col: str = "doc_id") -> DataFrame:
    """(doc_id, leaf, subroot, root, proof, folded_root, verified) for every row
    of ``docs``: the manifest's entry, the root that the row itself gives with
    that entry's proof, and whether the two agree. Rows that the manifest
    doesn't list are not verified, and their other columns are null."""
    found = _keyed(docs, fields, group_col, id_col).withColumnRenamed("leaf", "found")
    return found.join(manifest, ["tree", "id"], "left").withColumn("folded_root", folded(F.col("found"), F.col("proof"))).select(
        "doc_id", "leaf", "subroot", "root", "proof", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
