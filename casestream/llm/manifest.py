"""A Merkle manifest of a corpus, and the check of a copy against it.

Every row is a leaf of its source's tree; the sources' roots are the leaves of one more tree. Three
neighbours at a time are hashed into their parent. The levels are stored as node rows: a row holds
three levels, up to 27 entries wide at the bottom, and names its parent's row and its place there.
A recursive query climbs to the root. On the way it collects the siblings' digests, which prove that
a leaf belongs to the corpus, and folds the digest of each of the copy's rows upwards. Leaves of the
same lowest row climb together, because from there on they have the same siblings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casestream.llm.tables import number_rows, staged

#: Children of a node, and entries at the bottom of a node row: three levels of them.
RUN, WIDTH = 3, 27
#: Node rows are numbered by the first leaf below them and their height, which stays under this.
HEIGHTS = 32
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

#: The siblings to the left and right of slot ``at.slot`` in ``level``, as text.
LEFT = "array_join(slice(level, at.slot - at.slot % 3 + 1, at.slot % 3), '')"
RIGHT = "array_join(slice(level, at.slot + 2, 2 - at.slot % 3), '')"


def _folded(levels: str, digest: str, slot: str) -> str:
    """SQL: the digest above ``levels`` if ``digest`` stands in ``slot`` at their bottom."""
    return f"""unhex(aggregate({levels}, named_struct('digest', lower(hex({digest})), 'slot', {slot}), (at, level) ->
      named_struct('digest', sha2(concat({LEFT}, at.digest, {RIGHT}), 256), 'slot', cast(at.slot div 3 as int))).digest)"""


def _siblings(levels: str, slot: str) -> str:
    """SQL: the digests of the siblings on the way up from ``slot``, joined."""
    return f"""aggregate({levels}, named_struct('proof', '', 'slot', {slot}), (at, level) ->
      named_struct('proof', concat(at.proof, {LEFT}, {RIGHT}), 'slot', cast(at.slot div 3 as int))).proof"""


#: Each step takes the leaves of a lowest row to the next row above. Row 0 stands above the root.
CLIMB_SQL = f"""
WITH RECURSIVE climb(row, node, slot, digests, proof) AS (
  SELECT node, up.node, up.slot, transform(leaves, (leaf, i) -> {_folded("levels", "leaf.found", "i")}), '' FROM {{lowest}}
  UNION ALL
  SELECT c.row, n.up.node, n.up.slot, transform(c.digests, digest -> {_folded("n.levels", "digest", "c.slot")}),
    concat(c.proof, {_siblings("n.levels", "c.slot")})
  FROM climb c JOIN {{nodes}} n ON c.node = n.node
)
SELECT row, digests, proof FROM (SELECT * FROM climb LIMIT ALL) WHERE node = 0
"""


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _parents(level: str) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(level, i * RUN + 1, RUN), ""), 256))


def _place(height: int, position: Column) -> Column:
    """The node row and the slot of entry ``position`` of a height. The tree of sources is numbered below zero."""
    first = F.greatest(F.col("tree"), F.lit(0)) + F.floor(position / WIDTH) * WIDTH ** (height + 1)
    row = (first * HEIGHTS + height + 1) * F.when(F.col("tree") < 0, -1).otherwise(1)
    return F.struct(row.alias("node"), (position % WIDTH).cast("int").alias("slot"))


def node_rows(entries: DataFrame, height: int, top: Column) -> DataFrame:
    """The node rows over ``entries``: ``tree``, ``rank``, ``size`` of the tree, ``position`` and ``leaf``, a struct with ``digest``.

    Each row is an entry of the next height. The last one of a tree is found at ``top``.
    """
    rows = entries.groupBy("tree", "rank", "size", F.floor(F.col("position") / WIDTH).alias("position"))
    rows = rows.agg(F.sort_array(F.collect_list(F.struct(F.col("position").alias("at"), "leaf")))["leaf"].alias("leaves"))
    rows = rows.withColumn("l0", F.transform("leaves", lambda leaf: F.lower(F.hex(leaf["digest"]))))
    for below, above in (("l0", "l1"), ("l1", "l2"), ("l2", "l3")):
        rows = rows.withColumn(above, _parents(below))
    size = F.col("size")
    levels = F.when(size == 1, 0).when(size <= RUN, 1).when(size <= RUN * RUN, 2).otherwise(3)
    left = F.ceil(size / WIDTH)
    return staged(rows.select(
        "tree", "rank", left.alias("size"), "position", "leaves",
        F.unhex(F.element_at(F.array("l0", "l1", "l2", "l3"), levels + 1)[0]).alias("digest"),
        F.slice(F.array("l0", "l1", "l2"), 1, levels).alias("levels"),
        _place(height, F.col("position") * WIDTH)["node"].alias("node"),
        F.when(left == 1, top).otherwise(_place(height + 1, F.col("position"))).alias("up"),
    ), "nodes")


def grow(entries: DataFrame, top: Column) -> list[DataFrame]:
    """All node rows of the trees over ``entries``, by height."""
    heights, widest = [], entries.agg(F.max("size")).first()[0]
    while widest is not None and (widest > 1 or not heights):
        heights.append(node_rows(entries, len(heights), top))
        above = heights[-1].where("size > 1")
        entries = above.select("tree", "rank", "size", "position", F.struct("digest").alias("leaf"))
        widest = -(-widest // WIDTH)
    return heights


def check_copy(docs: DataFrame, found_col: str, id_col: str = "doc_id", source_col: str = "source",
               text_col: str = "text", columns: Sequence[str] = COLUMNS) -> DataFrame:
    """One row for each document: its place in the manifest, and whether the copy's text is the same.

    ``found_col`` holds the text as the copy has it. ``subroot`` and ``root`` are those of ``docs``,
    ``proof_sha256`` is the digest of the siblings on the way to the root, and ``folded_root`` the root
    that follows from the copy's row and these siblings; the row is ``verified`` if it is the root.

    Nulls are values of their own: a null text differs from an empty one, and rows without a source form
    the first tree. Rows that repeat an id come in the order of their digests, and equal rows are
    leaves of their own. No documents give no rows. Other columns are ignored, whatever their names.
    """
    copy = [F.col(found_col) if c == text_col else F.col(c) for c in columns]
    leaves = docs.select(
        F.col(source_col).alias("source"), F.col(id_col).alias("id"),
        row_digest([F.col(c) for c in columns]).alias("digest"), row_digest(copy).alias("found"),
    )
    placed = number_rows(leaves, ["source", "id", "digest"], "place", "rows")
    sources = placed.groupBy("source").agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    sources = staged(number_rows(sources, ["tree"], "rank", "trees"), "sources")
    own = placed.alias("p").join(sources.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")))
    own = own.select("tree", "rank", "size", (F.col("place") - F.col("tree")).alias("position"), F.struct("id", "digest", "found").alias("leaf"))

    root_place = F.struct(F.lit(0).cast("long").alias("node"), F.lit(0).alias("slot"))
    among_sources = F.struct(
        (-(F.floor(F.col("rank") / WIDTH) * WIDTH * HEIGHTS + 1)).alias("node"), (F.col("rank") % WIDTH).cast("int").alias("slot"))
    rows = grow(own, among_sources)
    if not rows:
        return docs.sparkSession.createDataFrame([], RESULT.format(id=docs.select(id_col).dtypes[0][1], id_col=id_col))
    subroots = reduce(DataFrame.union, [r.where("size = 1").select("tree", "rank", "digest") for r in rows])
    tops = subroots.select(
        F.lit(-1).cast("long").alias("tree"), F.lit(0).cast("long").alias("rank"), F.lit(sources.count()).alias("size"),
        F.col("rank").alias("position"), F.struct("digest").alias("leaf"))
    over_sources = grow(tops, root_place)
    root = F.lit(over_sources[-1].first()["digest"].hex())

    nodes = staged(reduce(DataFrame.union, [r.select("node", "up", "levels") for r in rows[1:] + over_sources]), "nodes")
    climbed = staged(docs.sparkSession.sql(CLIMB_SQL, lowest=rows[0], nodes=nodes), "climbed")
    own_siblings = _siblings("levels", "i")
    each = F.expr(f"transform(leaves, (leaf, i) -> struct(leaf.id, leaf.digest, digests[i] as folded, sha2(concat({own_siblings}, proof), 256) as proof))")
    joined = rows[0].select("tree", "node", "leaves", "levels").join(climbed, F.col("node") == F.col("row"))
    found = joined.select("tree", F.explode(each).alias("leaf")).join(subroots.select("tree", "digest"), "tree")
    folded = F.lower(F.hex("leaf.folded"))
    return found.select(
        F.col("leaf.id").alias(id_col), F.lower(F.hex("leaf.digest")).alias("leaf"), F.lower(F.hex("digest")).alias("subroot"),
        root.alias("root"), F.col("leaf.proof").alias("proof_sha256"), folded.alias("folded_root"), (folded == root).alias("verified"),
    )


RESULT = "{id_col} {id}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
