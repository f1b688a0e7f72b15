"""Manifest of a data set as a persistent Merkle tree.

Every document is a leaf. The leaves of one language, by document id, form a tree
in which runs of up to FAN nodes share a parent; the trees of all languages hang
below one root. Changing a leaf doesn't rebuild anything: the new version copies
the leaf's ancestors and shares every other node with the version before.

The tree is kept in aligned blocks of FAN ** LEVELS nodes, one row each. A block is a
small tree of its own, so versions start within their block, and go on in the few
blocks above, whose nodes are handed down to all blocks below.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.operators.ordered import with_ordinal
from linkpulse.session import materialize
from linkpulse.sources.tables import read_table

FAN = 8
LEVELS = 4               # levels of a block
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

Siblings = list[tuple[bytes, bytes]]  # per level, the digests left and right of a node


def digest(data: bytes) -> bytes:
    return sha256(data).hexdigest().encode()


class Tree:
    """The nodes of one block, level by level; never changed once built."""

    def __init__(self, leaves: list[bytes], first_of_group: bool, levels: int = LEVELS):
        self.levels = [leaves]
        # A group's first block ends early if it is the only one; later ones are always full height.
        while len(self.levels) <= levels and (len(self.levels[-1]) > 1 or not first_of_group):
            below = self.levels[-1]
            self.levels.append([digest(b"".join(below[i:i + FAN])) for i in range(0, len(below), FAN)])

    @property
    def root(self) -> bytes:
        return self.levels[-1][0]

    def siblings(self, leaf: int) -> Siblings:
        """What a version that changes this leaf shares, from the leaf's own run upward."""
        out = []
        for nodes in self.levels[:-1]:
            first = leaf // FAN * FAN
            out.append((b"".join(nodes[first:leaf]), b"".join(nodes[leaf + 1:first + FAN])))
            leaf //= FAN
        return out


def copied_path(leaf: bytes, shared: Siblings) -> list[bytes]:
    """The new ancestors of a version in which one leaf has the digest ``leaf``, bottom up."""
    path = []
    for left, right in shared:
        leaf = digest(left + leaf + right)
        path.append(leaf)
    return path


def field_text(column: str, data_type: str) -> Column:
    """``-`` for null, else the value's length in UTF-8 bytes, a colon and the value."""
    value = F.col(column).cast("string") if data_type != "string" else F.col(column)
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_digest(docs: DataFrame, fields: Sequence[str], **changed: Column) -> Column:
    """SHA-256 over ``fields``, with other values for those in ``changed``."""
    types = dict(docs.dtypes)
    parts = [F.when(F.col(f).isNull(), "-").otherwise(
        F.concat(F.octet_length(changed[f]).cast("string"), F.lit(":"), changed[f]))
        if f in changed else field_text(f, types[f]) for f in fields]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _tree(row: dict, levels: int) -> Tree:
    return Tree([d.encode() for d in row["digests"]], row["block"] == 0, levels)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}


def _blocks(nodes: DataFrame, levels: int, name: str, *payload: str) -> DataFrame:
    """Nodes (grp, ordinal, digest, ...) as rows (grp, block, digests, ..., root), in order within each block."""
    place = F.col("ordinal") - 1
    packed = (nodes.groupBy("grp", F.floor(place / FAN ** levels).cast("long").alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("ordinal", "digest", *payload))).alias("n"))
              .select("grp", "block", F.col("n.digest").alias("digests"), *[F.col(f"n.{c}").alias(c) for c in payload]))

    def add_root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [_tree({"digests": d.as_py(), "block": b.as_py()}, levels).root.decode()
                     for d, b in zip(batch["digests"], batch["block"])]
            yield batch.append_column("root", pa.array(roots, pa.string()))

    kinds = dict(packed.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in packed.columns) + ", root string"
    return materialize(packed.mapInArrow(add_root, schema), name)


def _climb(nodes: DataFrame, levels: int, name: str, *payload: str) -> list[DataFrame]:
    """Layers of blocks, each over the roots of the one before, until every group has one root."""
    layers = [_blocks(nodes, levels, name, *payload)]
    while layers[-1].where("block > 0").limit(1).count():
        up = layers[-1].select("grp", (F.col("block") + 1).alias("ordinal"), F.col("root").alias("digest"))
        layers.append(_blocks(up, levels, f"{name}_{len(layers)}"))
    return layers


def _with_above(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Join each block with the siblings above it: ``above`` has (grp, block, left, right)."""
    above = above.select(F.col("grp").alias("_g"), F.col("block").alias("_b"), "left", "right")
    return (blocks.join(above, F.col("grp").eqNullSafe(F.col("_g")) & (F.col("block") == F.col("_b")), "left")
            .drop("_g", "_b"))


def _hand_down(blocks: DataFrame, levels: int, above: DataFrame) -> DataFrame:
    """Siblings on the way to the top, for each node of the blocks: (grp, block, left, right)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            tree, over = _tree(row, levels), list(zip(row["left"] or [], row["right"] or []))
            paths = [[(a.decode(), b.decode()) for a, b in tree.siblings(i)] + over for i in range(len(row["digests"]))]
            yield pa.record_batch({
                "grp": pa.array([row["grp"]] * len(paths), pa.string()),
                "block": pa.array([row["block"] * FAN ** levels + i for i in range(len(paths))], pa.int64()),
                "left": pa.array([[a for a, _ in p] for p in paths], pa.list_(pa.string())),
                "right": pa.array([[b for _, b in p] for p in paths], pa.list_(pa.string()))})

    return _with_above(blocks, above).mapInArrow(run, "grp string, block long, left array<string>, right array<string>")


def manifest(docs: DataFrame, change: Callable[[DataFrame], Column] | None = None,
             fields: Sequence[str] = FIELDS, id_col: str = "doc_id", group_col: str = "lang",
             levels: int = LEVELS) -> DataFrame:
    """Leaves, roots and proofs of all documents, and the version that each changed one creates.

    ``change(docs)`` gives a document's present leaf digest, or null where it is
    unchanged. Every document is verified by itself: its version holds its present
    leaf and shares all other nodes with the original tree.

    Returns (id, leaf, subroot, root, proof_sha256, copied, folded_root, verified).
    ``copied`` holds the ancestors that the document's version doesn't share, bottom
    up; it ends with ``folded_root``. A null id or group sorts first. Rows of one id
    are ordered by their digest, so repeated rows are leaves side by side and each
    gets a result. An empty table gives an empty result.
    """
    leaf = leaf_digest(docs, fields)
    now = change(docs) if change else F.lit(None).cast("string")
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(group_col).cast("string").alias("grp"),
                                   leaf.alias("digest"), now.alias("now")), "manifest_leaves")
    id_type = dict(rows.dtypes)["id"]
    leaves = _climb(with_ordinal(rows, ["id", "digest"], keys=["grp"]), levels, "manifest", "id", "now")

    # The groups' roots, null first and by their bytes, are the leaves of the tree on top.
    tops = leaves[-1].select(F.col("grp").alias("member"), F.col("root").alias("digest"))
    tops = materialize(with_ordinal(tops, ["member"]).withColumn("grp", F.lit("")), "manifest_groups")
    above = None
    for blocks in reversed(_climb(tops, levels, "manifest_top")):
        if above is None:
            root = blocks.select("root").first()
            above = blocks.select("grp", "block", *[F.array().cast("array<string>").alias(c) for c in ("left", "right")])
        above = _hand_down(blocks, levels, above)
    above = (above.join(tops.select((F.col("ordinal") - 1).alias("block"), "member"), "block")
             .select(F.col("member").alias("grp"), F.lit(0).cast("long").alias("block"), "left", "right"))
    subroots = leaves[-1].select(F.col("grp").alias("_s"), F.col("root").alias("subroot"))
    for blocks in reversed(leaves[1:]):
        above = _hand_down(blocks, levels, above)
    top = root["root"] if root else ""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            tree = _tree(row, levels)
            over = [(a.encode(), b.encode()) for a, b in zip(row["left"], row["right"])]
            proofs, paths = [], []
            for i, (was, is_now) in enumerate(zip(row["digests"], row["now"])):
                shared = tree.siblings(i) + over
                proofs.append(sha256(b"".join(a + b for a, b in shared)).hexdigest())
                paths.append([(is_now or was).encode(), *copied_path((is_now or was).encode(), shared)])
            n = len(proofs)
            yield pa.record_batch([
                pa.array(row["id"], id_pa), pa.array(row["digests"], pa.string()),
                pa.array([row["subroot"]] * n, pa.string()), pa.array([top] * n, pa.string()),
                pa.array(proofs, pa.string()), pa.array([[d.decode() for d in p[1:]] for p in paths], pa.list_(pa.string())),
                pa.array([p[-1].decode() for p in paths], pa.string()),
                pa.array([p[-1].decode() == top for p in paths], pa.bool_())],
                ["id", "leaf", "subroot", "root", "proof_sha256", "copied", "folded_root", "verified"])

    id_pa = {"string": pa.string(), "int": pa.int32()}.get(id_type, pa.int64())
    blocks = (_with_above(leaves[0], above)
              .join(subroots, F.col("grp").eqNullSafe(F.col("_s"))).drop("_s"))
    return (blocks.mapInArrow(verify, f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, "
                                      "copied array<string>, folded_root string, verified boolean")
            .withColumnRenamed("id", id_col))


def lower_cased_thirds(docs: DataFrame) -> Column:
    """Present digests after A to Z of every third text (by the CRC-32 of its id) became lower-case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return F.when(hit, leaf_digest(docs, FIELDS, text=F.translate("text", upper, upper.lower())))


def manifest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each document after the text of every third one was lower-cased."""
    return manifest(read_table(spark, data_dir, "documents"), lower_cased_thirds).drop("copied")
