"""The tree of shared beginnings of conversations: who starts alike, and what storing each beginning once saves.

Each distinct sequence of first turns is a node.  A turn is known by a 128-bit digest of its place, role and text,
and a node by the digests of its turns together, so texts are never shuffled.  Most beginnings belong to a single
conversation and need no grouping at all.  A count-min sketch of all beginnings finds them: where it has counted one,
there is no other.  Such nodes are made where they stand; only beginnings that may be shared are grouped.

The sketch has a set largest size.  In corpora far beyond it fewer single beginnings are recognised, and more
are grouped; the result is the same.

Turns follow each other by number, NULL first; turns with equal numbers in an order that depends only on what
they say.  NULL roles and texts count as empty.  Turns without a conversation id are left out.  Without any
conversation there are no nodes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from liftlens.llm.storage import written

LARGEST_SKETCH = 2 ** 24
_CHUNK = 2 ** 16
# Turns of one conversation, or ids of one list, that are handled together
_STRETCH = 4096
_STRETCH_KEYS = ["conv_id", "stretch"]
_NODE = "struct<a:long,b:long>"


def _digest(*parts) -> Column:
    return F.struct(F.xxhash64(F.lit(0), *parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def _plus(x: Column, y: Column) -> Column:
    return x + y


def _so_far(rows: DataFrame, order: list[Column], values: dict[str, tuple]) -> DataFrame:
    """Running and total value of columns within each conversation, however long it is.

    ``rows`` has ``conv_id`` and ``stretch``, whose numbers ascend in ``order``.  ``values`` gives for each new
    column the aggregate, the column and what combines two values.  Totals are named ``all_`` and the column.
    Sums inside a stretch are joined with those of the stretches before it.
    """
    inside = Window.partitionBy(*_STRETCH_KEYS).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    sums = rows.groupBy(*_STRETCH_KEYS).agg(*[f(c).alias(name) for name, (f, c, _) in values.items()]).select(
        *_STRETCH_KEYS, *[F.coalesce(f(name).over(before), F.lit(0)).alias(f"before_{name}") for name, (f, _, _) in values.items()],
        *[f(name).over(whole).alias(f"all_{name}") for name, (f, _, _) in values.items()])
    running = rows.withColumns({name: f(c).over(inside) for name, (f, c, _) in values.items()})
    return running.join(sums, _STRETCH_KEYS).withColumns(
        {name: add(F.col(name), F.col(f"before_{name}")) for name, (_, _, add) in values.items()}).drop(
        *[f"before_{name}" for name in values])


def prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn of each conversation, for the beginning that ends there.

    ``conv_id``, ``depth``, ``node``, ``parent`` and ``end`` (digests of this beginning, the one before it and the
    whole conversation), ``words`` of the last text and whether it is the ``last`` turn.
    """
    text = F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", _digest(F.coalesce("role", F.lit("")), text).alias("said"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.coalesce(F.floor(F.col("turn") / _STRETCH), F.lit(-2 ** 62)).alias("stretch"))
    placed = _so_far(said, [F.col("turn"), F.col("said")], {"depth": (F.sum, F.lit(1), _plus)})
    turn = placed.withColumn("turn", _digest("depth", "said.a", "said.b")).withColumns(
        {"own_a": F.col("turn.a"), "own_b": F.col("turn.b")}).drop("turn", "said")
    both = _so_far(turn, [F.col("depth")], {x: (F.bit_xor, F.col(f"own_{x}"), Column.bitwiseXOR) for x in "ab"})
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    return both.select("conv_id", "depth", pair(F.col("a"), F.col("b")).alias("node"),
                       pair(F.col("a").bitwiseXOR(F.col("own_a")), F.col("b").bitwiseXOR(F.col("own_b"))).alias("parent"),
                       pair(F.col("all_a"), F.col("all_b")).alias("end"), "words",
                       (F.col("depth") == F.col("all_depth")).alias("last"))


def _counters(node, width: int) -> list[np.ndarray]:
    """Which counter of each row of the sketch a node has: different bits of its digest."""
    a, b = (x.to_numpy() for x in node.flatten())
    return [x & (width - 1) for x in (a, a >> 32, b)]


def sketch(nodes: DataFrame, width: int) -> np.ndarray:
    """Count-min sketch of the column ``node``: three rows of ``width`` counters that stop at 2.

    Each task counts its own rows; the counters are added up in chunks by as many tasks as there are chunks.
    """

    def chunks(counts: dict):
        for number, chunk in counts.items():
            if chunk.any():
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([number], pa.int32()), "counts": [chunk.tobytes()]})

    def counted(batches):
        counts = np.zeros((3, width), "u1")
        for batch in batches:
            for row, at in zip(counts, _counters(batch.column(0), width)):
                found, times = np.unique(at, return_counts=True)
                row[found] = np.minimum(row[found] + times, 2)
        yield from chunks(dict(enumerate(counts.reshape(-1, min(width, _CHUNK)))))

    def added(batches):
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, chunk in zip(*batch.to_pydict().values()):
                new = np.frombuffer(chunk, "u1")
                counts[number] = np.minimum(counts[number] + new, 2) if number in counts else new
        yield from chunks(counts)

    kind = "chunk int, counts binary"
    total = np.zeros((3 * width // min(width, _CHUNK), min(width, _CHUNK)), "u1")
    for number, chunk in nodes.select("node").mapInArrow(counted, kind).repartition("chunk").mapInArrow(added, kind).collect():
        total[number] = np.frombuffer(chunk, "u1")
    return total.reshape(3, width)


def _screened(found: DataFrame, counts: np.ndarray) -> DataFrame:
    """``found`` with whether its node, parent and end are proven to belong to one conversation only."""
    shared = found.sparkSession.sparkContext.broadcast(counts)
    names = ["node", "parent", "end"]

    def batch_of(batches):
        for batch in batches:
            single = [np.minimum.reduce([row[at] for row, at in zip(
                shared.value, _counters(batch.column(name), shared.value.shape[1]))]) == 1 for name in names]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, single)],
                                             [*batch.schema.names, *[f"{name}_single" for name in names]])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema)
    return found.mapInArrow(batch_of, f"{kinds}, node_single boolean, parent_single boolean, end_single boolean")


def _list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each ``node``.

    Ids are joined in stretches first; a list of any length then passes through its hash piece by piece.
    """
    texts = ends.groupBy("node", F.floor(F.col("conv_id") / _STRETCH).alias("stretch")).agg(F.array_join(F.transform(
        F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))

    def batch_of(batches):
        node, digest = None, None

        def done():
            return pa.RecordBatch.from_arrays([pa.array([node], batch.column(0).type), pa.array([digest.hexdigest()])],
                                              ["node", "ends_sha256"])

        for batch in batches:
            for following, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if following == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        yield done()
                    node, digest = following, hashlib.sha256(ids.encode())
        if node:
            yield done()

    return texts.repartition("node").sortWithinPartitions("node", "stretch").select("node", "ids").mapInArrow(
        batch_of, f"node {_NODE}, ends_sha256 string")


def _shared_nodes(rows: DataFrame, branches: DataFrame) -> DataFrame:
    """Nodes of the beginnings in ``rows``, grouped exactly; ``branches`` are the single nodes below them."""
    grouped = written(rows.groupBy("node").agg(
        F.min("conv_id").alias("smallest"), F.count("*").alias("n_convs"), *[F.first(c).alias(c) for c in ("depth", "parent")]),
        "beginnings")
    children = grouped.select("parent").unionAll(branches.select("parent")).groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    above = grouped.select(F.col("node").alias("parent"), F.col("smallest").alias("parent_conv_id"))
    # a parent that is not grouped here is proven to belong to one conversation, which is then that of the node
    return written(grouped.join(children, "node", "left").join(above, "parent", "left").select(
        "node", "smallest", "depth", F.coalesce("parent_conv_id", "smallest").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children")), "beginnings")


def _below(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each row of a shared beginning, what its conversation adds to the subtree from there on.

    Every node counts once, with its smallest conversation: ``leaves`` are ends that no other conversation
    goes on from, ``saved`` the words of turns that an earlier conversation has already.
    """
    first = F.col("conv_id") == F.col("smallest")
    own = rows.join(nodes.select("node", "smallest", "n_children"), "node").select(
        "conv_id", "depth", "node", "end_single", F.when(first, 0).otherwise(F.col("words")).alias("again"),
        (F.col("last") & first & (F.col("n_children") == 0)).cast("long").alias("leaf"),
        (-F.floor(F.col("depth") / _STRETCH)).alias("stretch"))
    sums = _so_far(own, [F.desc("depth")], {"saved": (F.sum, F.col("again"), _plus), "leaves": (F.sum, F.col("leaf"), _plus)})
    return sums.select("node", "saved", F.when(F.col("end_single"), 1).otherwise(F.col("leaves")).alias("leaves"),
                       (F.col("depth") == 1).alias("top"))


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the tree of beginnings of ``turns`` (``conv_id`` long, ``turn``, ``role``, ``text``).

    ``conversations`` may list more ``conv_id``, for conversations without turns; they end at the root.
    A node is named by ``conv_id``, its smallest conversation, and ``depth``.  It has ``parent_conv_id`` (NULL for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` below it or itself, ``saved_tokens`` (words not stored again if each
    turn below it, its own included, is stored once) and ``ends_sha256``, which digests the ids that end there.
    """
    spark = turns.sparkSession
    found = written(prefixes(turns), "beginnings")
    width = min(LARGEST_SKETCH, 1 << max(10, (4 * found.count()).bit_length()))
    # the root is not in the sketch and belongs to all
    screened = _screened(found, sketch(found, width)).withColumn("parent_single", F.expr("parent_single AND depth > 1"))
    # single nodes whose parent may be shared go along, to learn the parent's name
    near = written(screened.where("NOT node_single OR NOT parent_single"), "beginnings")
    rows, branches = near.where("NOT node_single"), near.where("node_single")
    nodes = _shared_nodes(rows, branches)
    below = written(_below(rows, nodes), "beginnings")

    ids = found.where("last").select("conv_id")
    silent = (conversations if conversations is not None else ids).select("conv_id").where("conv_id IS NOT NULL").distinct().join(
        ids, "conv_id", "left_anti")
    smallest, n_convs = ids.unionAll(silent).agg(F.min("conv_id"), F.count("*")).first()
    if not n_convs:
        return spark.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                                         "n_leaves long, saved_tokens long, ends_sha256 string")
    shared_leaves, saved = below.where("top").agg(F.sum("leaves"), F.sum("saved")).first()
    at_top = branches.where("depth = 1").count()
    children = at_top + nodes.where("depth = 1").count()
    top = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    number = lambda n: F.lit(n).cast("long")
    root = spark.range(1).select(
        top.alias("node"), number(smallest).alias("smallest"), number(0).alias("depth"), number(None).alias("parent_conv_id"),
        number(n_convs).alias("n_convs"), number(children).alias("n_children"),
        number(at_top + (shared_leaves or 0) or 1).alias("n_leaves"), number(saved or 0).alias("saved_tokens"))

    sums = below.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = _list_digests(rows.where("last").select("node", "conv_id").unionAll(silent.select(top.alias("node"), "conv_id")))
    parent = F.when(F.col("depth") == 1, number(smallest)).otherwise(F.col("parent_conv_id"))
    shared = nodes.withColumn("parent_conv_id", parent).join(sums, "node").unionByName(root).join(ends, "node", "left").select(
        F.col("smallest").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

    def alone(rows, parent):
        return rows.select("conv_id", "depth", parent.alias("parent_conv_id"), number(1).alias("n_convs"),
                           F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"), number(1).alias("n_leaves"),
                           number(0).alias("saved_tokens"),
                           F.sha2(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"))

    above = nodes.select(F.col("node").alias("parent"), F.col("smallest").alias("parent_conv_id"))
    return shared.unionByName(alone(branches.join(above, "parent", "left"), parent)).unionByName(
        alone(screened.where("node_single AND parent_single"), F.col("conv_id")))
