"""A Merkle manifest of a table: a digest of every row, of every group of rows and of the whole.

Whoever knows the root digest can tell from one row and its proof, the digests
beside its way to the root, whether that row is unchanged.

The tree is stored as rows that link to their parents.  A recursive query climbs
from every leaf at once: each step joins the node's row, appends the siblings on
the way to its parent and folds the leaf's digest with them.  A parent lies up to
``LEVELS`` levels above its children, and a node's row holds the siblings of all
of these levels, so that a leaf is shuffled once for every 4,096-fold of the table
and not for every doubling.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwell.session import configure, scratch_dir

LEVELS = 12
TOP = 1_000  # steps of the tree over the groups count from here, those within groups from 0
BLOCK = 1 << LEVELS  # leaves that share one copy of the nodes above them, so that no node is a hot join key

NODE_TYPE = ("step int, node long, first_block long, last_block long, parent_step int, parent long, "
             "way array<struct<before: binary, after: binary>>, tree string, group_node long, place long, size long, "
             "top binary, top_last_block long")

# Ascends from every leaf; ``{leaves}`` and ``{nodes}`` stand for the stored tables.  A fold hashes hexadecimal digits.
CLIMB_SQL = """
WITH RECURSIVE climb (doc_id, leaf, group_node, block, step, node, folded, proof) AS (
    SELECT doc_id, leaf, group_node, block, 0, node, tampered, CAST('' AS BINARY) FROM {leaves}
  UNION ALL
    SELECT c.doc_id, c.leaf, c.group_node, c.block, n.parent_step, n.parent,
           aggregate(n.way, c.folded, (digest, s) ->
               unhex(sha2(concat(lower(hex(s.before)), lower(hex(digest)), lower(hex(s.after))), 256))),
           aggregate(n.way, c.proof, (proof, s) -> concat(proof, s.before, s.after))
    FROM climb c JOIN {nodes} n ON n.step = c.step AND n.node = c.node AND n.block = c.block
)
SELECT doc_id, leaf, group_node, folded, proof FROM climb WHERE step IS NULL
"""


def hexadecimal(digest: str) -> Column:
    """Lower-case hexadecimal digits of a digest."""
    return F.lower(F.hex(digest))


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each written as its length in bytes, a colon and the value, or as a dash if null."""
    written = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")),
                          F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*written), 256))


def numbered(rows: DataFrame, tree: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``node``, a number that rises with ``tree`` and ``order``, and ``place`` and ``size`` in their tree.

    The rows are range-sorted and stored, which fixes their numbers; one small
    table of the rows of each tree in each partition gives the places.
    """
    spark = configure(rows.sparkSession)
    path = scratch_dir(spark, name)
    keys = [tree, *order]
    (rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys).sortWithinPartitions(*keys)
     .withColumn("node", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path).withColumn("part", F.shiftright("node", 33))
    parts = stored.groupBy(tree, "part").agg(F.count("*").alias("n"), F.min("node").alias("start"))
    so_far = Window.partitionBy(tree).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(tree)
    parts = parts.select(tree, "part", "start", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("earlier"),
                         F.sum("n").over(whole).alias("size"), F.min("start").over(whole).alias("group_node"))
    return stored.join(parts, [tree, "part"]).select(
        *stored.drop("part").columns, "size", "group_node", (F.col("earlier") + F.col("node") - F.col("start")).alias("place"))


def grown(step: int, above: int | None) -> Callable[[pa.Table], pa.Table]:
    """Builds up to ``LEVELS`` levels over one run of neighbouring nodes and returns each node's way to the top."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table["size"][0].as_py()
        nodes = [d.hex() for d in table["digest"].to_pylist()]
        levels = LEVELS if size > BLOCK else (size - 1).bit_length()
        ways: list[list[dict]] = [[] for _ in nodes]
        for level in range(levels):
            for i, way in enumerate(ways):
                at = i >> level
                first = at - at % 2
                way.append({"before": bytes.fromhex("".join(nodes[first:at])),
                            "after": bytes.fromhex("".join(nodes[at + 1:first + 2]))})
            nodes = [hashlib.sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
        last = size <= BLOCK
        n = len(ways)
        top = table["group_node" if last else "node"][0].as_py()
        columns = {
            "step": [step] * n, "node": table["node"], "first_block": table["first_block"], "last_block": table["last_block"],
            "parent_step": [above if last else step + 1] * n, "parent": [top] * n, "way": ways, "tree": table["tree"],
            "group_node": table["group_node"], "place": table["place"], "size": table["size"],
            "top": [bytes.fromhex(nodes[0])] * n, "top_last_block": [max(table["last_block"].to_pylist())] * n,
        }
        way = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
        kinds = {"step": pa.int32(), "parent_step": pa.int32(), "way": way, "top": pa.binary(), "tree": pa.string()}
        return pa.table({k: v.combine_chunks() if isinstance(v, pa.ChunkedArray) else pa.array(v, kinds.get(k, pa.int64()))
                         for k, v in columns.items()})

    return run


def build_trees(leaves: DataFrame, path: str, step: int, above: int | None) -> DataFrame:
    """Store the nodes over all ``leaves`` under ``path`` and return the top of each tree: ``tree, node, digest, last_block``.

    ``leaves`` has ``tree, node, group_node, place, size, digest, first_block, last_block``.
    Each round takes runs of up to 4,096 neighbouring nodes, one run to a
    group, and hands their tops to the next, until every tree has one top,
    whose parent is in step ``above``.
    """
    spark = leaves.sparkSession
    tops, largest = [], leaves.agg(F.max("size")).first()[0] or 1
    while True:
        made = f"{path}/step={step}"
        (leaves.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("run"))
         .applyInArrow(grown(step, above), NODE_TYPE).write.parquet(made))
        firsts = spark.read.parquet(made).where(F.col("place") % BLOCK == 0)
        tops.append(firsts.where(F.col("size") <= BLOCK).select(
            "tree", F.col("parent").alias("node"), F.col("top").alias("digest"), F.col("top_last_block").alias("last_block")))
        if largest <= BLOCK:
            break
        largest, step = -(-largest // BLOCK), step + 1
        leaves = firsts.where(F.col("size") > BLOCK).select(
            "tree", F.col("parent").alias("node"), "group_node", F.floor(F.col("place") / BLOCK).alias("place"),
            F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"), "first_block", F.col("top_last_block").alias("last_block"))
    whole = tops[0]
    for more in tops[1:]:
        whole = whole.unionByName(more)
    return whole


def prove_rows(docs: DataFrame, columns: list[str], group: str, order: str, changed: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check every row against it, with the digest ``changed`` where that isn't null.

    A leaf is the digest of a row's ``columns``.  The rows of one ``group``
    ascend by ``order`` and form a tree of their own, whose top is ``subroot``;
    the groups' tops ascend by name and form the tree under ``root``.  On each
    level every two neighbours become the digest of both, and a last one that
    is left over becomes the digest of itself alone.

    Returns ``order``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (the
    digest of all siblings from the leaf up), ``folded_root`` and ``verified``,
    whether that equals the root.  Nulls are values like any other and come
    first.  Rows with one ``order`` key ascend by their leaf, so equal rows are
    interchangeable.  An empty table gives no rows.
    """
    spark = configure(docs.sparkSession)
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group)), F.lit(""))  # keeps null apart from the empty name
    found = (docs.select(F.col(order).alias("doc_id"), tree.alias("tree"), row_digest(*map(F.col, columns)).alias("leaf"),
                         changed.alias("changed"), F.monotonically_increasing_id().alias("row"))
             .withColumn("tampered", F.coalesce("changed", "leaf")).drop("changed"))
    leaves = numbered(found, "tree", ["doc_id", "leaf", "row"], "leaves").withColumn(
        "block", F.floor(F.col("place") / BLOCK))
    path = scratch_dir(spark, "nodes")
    subroots = build_trees(leaves.select("tree", "node", "group_node", "place", "size", F.col("leaf").alias("digest"),
                                         F.col("block").alias("first_block"), F.col("block").alias("last_block")),
                           path, 0, TOP)
    named = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("node").alias("group"),
                                     "digest", "last_block"), "tree", ["name"], "groups").drop("node").withColumnRenamed("group", "node")
    root = build_trees(named.withColumn("first_block", F.lit(0).cast("long")), path, TOP, None)

    nodes = spark.read.schema(NODE_TYPE).parquet(path).select(
        "step", "node", "parent_step", "parent", "way", F.explode(F.sequence("first_block", "last_block")).alias("block"))
    climbed = scratch_dir(spark, "proofs")
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        spark.sql(CLIMB_SQL, leaves=leaves, nodes=nodes).write.parquet(climbed)
    finally:
        spark.conf.set(limit, before)
    tops = scratch_dir(spark, "tops")
    (named.crossJoin(root.select(F.col("digest").alias("root")))
     .select(F.col("node").alias("group_node"), hexadecimal("digest").alias("subroot"), hexadecimal("root").alias("root"))
     .write.parquet(tops))
    return (spark.read.parquet(climbed).join(spark.read.parquet(tops), "group_node")
            .select(F.col("doc_id").alias(order), hexadecimal("leaf").alias("leaf"), "subroot", "root",
                    F.sha2(hexadecimal("proof"), 256).alias("proof_sha256"), hexadecimal("folded").alias("folded_root"),
                    (hexadecimal("folded") == F.col("root")).alias("verified")))
