"""A Merkle manifest of a document table: one root digest, and for every document a short proof that it is part of it.

The documents of a source, by ``doc_id``, are the leaves of a tree in which every ``FAN`` neighbours become one node;
the roots of the sources, by source, are the leaves of one more tree. Documents are numbered within their source, and
the digits of that number to base ``FAN`` are grouped away one after the other, each grouping nesting the children in
their parent. That happens within blocks of ``FAN ** LEVELS`` nodes, so a block is one small row however large its
source is; the digests of the blocks are the nodes of the next tier. From the top down, every block then unfolds into
its children and the siblings on their way to the root: grouped by their block, not joined.

Odd input: a null column counts as null, not as empty; rows without a source form a source of their own, the first
one; a null ``doc_id`` comes first; rows with equal ``doc_id`` follow each other by digest; equal rows are leaves of
their own; an empty table gives an empty manifest. Columns that are not digested are ignored unless they are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.components import settle

#: Nodes that become one, and how often they do within one block.
FAN, LEVELS = 3, 5
#: What the digest of a document covers, in this order.
DIGESTED = ("doc_id", "source", "lang", "n_chars", "text")
_KEY = ["tree", "at"]


def leaf_digest(text: Column | str = "text") -> Column:
    """Digest of a document's columns, with ``text`` in place of its own text if given."""
    values = [F.col(c) for c in DIGESTED[:-1]] + [F.col(text) if isinstance(text, str) else text]
    values = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf and the siblings on its way lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column | str = "proof") -> Column:
    """Digest of all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place within the tree from 0, and ``total``, the nodes of the tree.

    Ranges of the order are numbered on their own and moved up by what lies before them, so a tree may hold most rows.
    """
    dealt = settle(settle(nodes).repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()))
    sizes = dealt.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("size"))
    ranges = Window.partitionBy("tree").orderBy("range")
    before = F.coalesce(F.sum("size").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    moved = sizes.select("tree", "range", before.alias("before"), F.sum("size").over(Window.partitionBy("tree")).alias("total"))
    own = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    return dealt.withColumn("own", own).join(moved, ["tree", "range"]).withColumn("at", F.col("before") + F.col("own") - 1)


def _merged(total: Column, level: int) -> Column:
    """Whether the nodes of a tree still become fewer at this level, the first being 1."""
    return total > FAN ** (level - 1)


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of nodes (tree, at, total, digest, item): its digest, and its nodes nested in ``kids``."""
    size = FAN ** LEVELS
    rows = nodes.select("tree", "total", F.floor(F.col("at") / size).alias("block"), (F.col("at") % size).alias("at"), "digest",
                        F.col("item").alias("kids")).repartition("tree", "block")
    for level in range(1, LEVELS + 1):
        rows = rows.groupBy("tree", "total", "block", F.floor(F.col("at") / FAN).alias("up")).agg(
            F.array_sort(F.collect_list(F.struct("at", "digest", "kids"))).alias("kids"))
        joined = F.sha2(F.array_join("kids.digest", ""), 256)
        rows = rows.select("tree", "total", "block", F.col("up").alias("at"), F.when(_merged(F.col("total"), level), joined)
                           .otherwise(F.get("kids.digest", F.lit(0))).alias("digest"), "kids")
    return rows.select("tree", F.col("block").alias("at"), "total", "digest", "kids")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, then the blocks of these blocks, until every tree is one block."""
    most = nodes.agg(F.max("total")).first()[0] or 0
    tiers = [settle(_blocks(nodes))]
    while (most := -(-most // FAN ** LEVELS)) > 1:
        total = F.ceil(F.col("total") / FAN ** LEVELS).alias("total")
        tiers.append(settle(_blocks(tiers[-1].select("tree", "at", total, "digest", F.struct(*_KEY).alias("item")))))
    return tiers


def _unfolded(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every node of the blocks: its ``item``, ``digest`` and ``proof``, and what else is known of its block."""
    def nodes(kids: Column, level: int, proof: Column) -> Column:
        def below(kid: Column, i: Column) -> Column:
            side = lambda part: F.array_join(F.transform(part, lambda k: k["digest"]), "")
            step = F.struct(side(F.slice(kids, 1, i)).alias("left"), side(F.slice(kids, i + 2, FAN)).alias("right"))
            way = F.when(_merged(F.col("block.total"), level), F.concat(F.array(step), proof)).otherwise(proof)
            if level == 1:
                return F.array(F.struct(kid["kids"].alias("item"), kid["digest"].alias("digest"), way.alias("proof")))
            return nodes(kid["kids"], level - 1, way)

        return F.flatten(F.transform(kids, below))

    known = [c for c in above.columns if c not in _KEY]
    both = blocks.select(*_KEY, F.struct("total", "kids").alias("block")).unionByName(
        above.select(*_KEY, F.struct(*known).alias("known")), allowMissingColumns=True)
    met = both.groupBy(*_KEY).agg(F.first("block", True).alias("block"), F.first("known", True).alias("known"))
    rest = [F.col(f"known.{c}") for c in known if c != "proof"]
    return met.select(*rest, F.inline(nodes(F.col("block.kids"), LEVELS, F.col("known.proof"))))


def build_manifest(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot`` (of its source), ``root`` and ``proof`` of every document, and the columns to keep.

    ``proof`` lists, from the leaf to the root, the digests ``left`` and ``right`` of the node on the way.
    """
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = documents.select(source.alias("tree"), "doc_id", leaf_digest().alias("digest"), F.struct("doc_id", *keep).alias("item"))
    per_source = _tiers(_numbered(leaves, ["doc_id", "digest"]))
    subroots = per_source[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest", F.struct(*_KEY).alias("item"))
    over_sources = _tiers(_numbered(subroots, ["source"]))

    step = "array<struct<left: string, right: string>>"
    nodes = over_sources[-1].select(*_KEY, F.col("digest").alias("root"), F.array().cast(step).alias("proof"))
    for blocks in reversed(over_sources):
        nodes = _unfolded(blocks, nodes).select("item.*", "root", F.col("digest").alias("subroot"), "proof")
    for blocks in reversed(per_source[1:]):
        nodes = _unfolded(blocks, nodes).select("item.*", "root", "subroot", "proof")
    return _unfolded(per_source[0], nodes).select("item.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")
