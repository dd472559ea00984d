"""The trie of all beginnings that conversations share, from their sorted order.

Conversations that begin alike stand next to each other once sorted, so every
prefix of turns owns an interval of them.  A sparse table over the common
prefix lengths of neighbours gives the least length of any stretch in two
lookups; with it each candidate prefix finds how far its interval reaches to
the left and to the right by a binary search of its own.

Sorted conversations are dealt into ranges, each searched by one task.  The few
prefixes that reach over the border of a range are put together from their
parts, since all figures of a node are sums or minima over its interval.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

#: Bytes that stand for one turn in a path.
STEP = 16
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, prefix binary, parent_prefix binary, ending binary")
_NODES_ARROW = pa.schema([(name, pa.int64()) for name in (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [(name, pa.binary()) for name in ("prefix", "parent_prefix", "ending")])
_NOBODY = np.iinfo(np.int64).max


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): each conversation's turns as digests of role and text, with the bytes of each text.

    Turns follow ``turn``, null first, then role and text.  ``conversations``
    (conv_id) adds conversations that may have no turn.  A path takes 16 bytes
    a turn, whatever the length of its text.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    step = F.struct("turn", F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return ordered.select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"),
                          F.col("steps.size").alias("sizes"))


def _common_turns(before: bytes | None, after: bytes | None) -> int:
    """Turns that two paths begin with in common; -1 where one of them does not exist."""
    if before is None or after is None:
        return -1
    size = min(len(before), len(after)) // STEP
    a, b = (np.frombuffer(path, "S16", size) for path in (before, after))
    apart = np.flatnonzero(a.view("V16") != b.view("V16")) if size else []
    return int(apart[0]) if len(apart) else size


def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Row k holds the least of every 2**k successive values."""
    rows = [values]
    while (width := 1 << len(rows)) <= len(values):
        last = rows[-1]
        rows.append(np.minimum(last[:len(values) - width + 1], last[width // 2:]))
    return rows


def _extents(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last of the ``count`` sorted paths that share ``depth`` turns with the path ``at``.

    Value i of the table's first row belongs to the border in front of path i.
    """
    left, right = at.copy(), at.copy()
    for power in reversed(range(len(table))):
        width, least = 1 << power, table[power]
        goes = right + width < count
        goes[goes] = least[right[goes] + 1] >= depth[goes]
        right[goes] += width
        goes = left - width >= 0
        goes[goes] = least[left[goes] - width + 1] >= depth[goes]
        left[goes] -= width
    return left, right


def _least(table: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least value of each stretch from ``left`` to ``right``, both included."""
    power = np.frexp((right - left + 1).astype(np.float64))[1] - 1
    out = np.empty(len(left), table[0].dtype)
    for k in np.unique(power):
        own = power == k
        out[own] = np.minimum(table[k][left[own]], table[k][right[own] - (1 << k) + 1])
    return out


def _nodes_of_range(rows: pa.Table) -> pa.Table:
    """All prefixes of one range of sorted paths; those that reach over its borders only with their part."""
    rows = rows.take(pc.sort_indices(rows["path"])).combine_chunks()
    paths = rows["path"].to_pylist()
    count = len(paths)
    lengths = np.array([len(p) // STEP for p in paths])
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    steps = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    held = np.concatenate([[0], np.cumsum(pc.list_flatten(rows["sizes"]).to_numpy())]).astype(np.int64)

    # Common turns of neighbours, the ranges before and after included.
    shorter = np.minimum(lengths[:-1], lengths[1:])
    first = np.cumsum(shorter) - shorter
    turn = np.arange(shorter.sum()) - np.repeat(first, shorter)
    apart = np.flatnonzero((steps[np.repeat(offsets[:-2], shorter) + turn]
                            != steps[np.repeat(offsets[1:-1], shorter) + turn]).any(axis=1))
    ends = np.append(apart, len(turn))[np.searchsorted(apart, first)]
    common = np.concatenate([[rows["common_before"][0].as_py()], np.minimum(ends - first, shorter),
                             [rows["common_after"][0].as_py()]])
    borders, smallest = _sparse_table(common), _sparse_table(
        pc.fill_null(rows["first_id"], _NOBODY).to_numpy().astype(np.int64))

    # Candidates: what two neighbours share, and every whole path.
    at = np.concatenate([np.arange(1, count), np.arange(count)])
    depth = np.concatenate([common[1:-1], lengths])
    left, right = _extents(borders, at, depth, count)
    key, kept, groups = np.unique(left * (lengths.max() + 1) + depth, return_index=True, return_inverse=True)
    forks = np.bincount(groups[:count - 1], minlength=len(key))
    left, right, deepest = left[kept], right[kept], depth[kept]
    outside = np.maximum(np.where(left > 0, common[left], -1), np.where(right < count - 1, common[right + 1], -1))
    over = _extents(borders, left, outside, count)

    # A row for each depth at which the prefix has this same interval.
    owner = np.repeat(np.arange(len(left)), deepest - outside)
    depth = np.arange(len(owner)) - np.repeat(np.cumsum(deepest - outside) - deepest, deepest - outside) + 1
    left, right, top = left[owner], right[owner], depth == outside[owner] + 1
    opened, closed = (left > 0) | (common[0] < depth), (right < count - 1) | (common[-1] < depth)

    def added(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[right + 1] - sums[left]

    members = rows["n"].to_numpy()
    n_convs = added(members)
    whole = held[offsets[1:]] - held[offsets[:-1]]
    fresh = held[offsets[1:]] - held[offsets[:-1] + np.maximum(common[:-1], 0)]
    above = held[offsets[left] + np.maximum(depth - 1, 0)] - held[offsets[left]]
    new_bytes = added(fresh) + np.where(opened, whole[left] - above - fresh[left], 0)
    children = np.where(depth == deepest[owner], forks[owner], 0) \
        + ((opened | (common[0] == depth)) & (lengths[left] > depth))

    ids = _least(smallest, left, right)
    parents = np.where(top, _least(smallest, *over)[owner], ids)
    crossing = ~(opened & closed)
    # The parent of a topmost depth has a wider interval, which may reach a border that this one does not.
    parent_left, parent_right = (np.where(top, wide[owner], own) for wide, own in zip(over, (left, right)))
    parent_crosses = (depth > 0) & (((parent_left == 0) & (common[0] >= depth - 1))
                                    | ((parent_right == count - 1) & (common[-1] >= depth - 1)))

    def digests(which: np.ndarray, depths: np.ndarray) -> pa.Array:
        """MD5 of the chosen prefixes; rows stand in order, so that longer ones go on from shorter ones."""
        made, place, done = [None] * len(which), -1, 0
        for row in np.flatnonzero(which).tolist():
            if left[row] != place or depths[row] < done:
                place, done, state = int(left[row]), 0, hashlib.md5()
            state.update(memoryview(paths[place])[done * STEP:int(depths[row]) * STEP])
            done, made[row] = int(depths[row]), state.digest()
        return pa.array(made, pa.binary())

    known = lambda values, absent: pa.array(values, mask=absent | (values == _NOBODY))
    return pa.Table.from_arrays(
        [known(ids, np.zeros(len(ids), bool)), pa.array(depth), known(parents, depth == 0), pa.array(n_convs),
         pa.array(children.astype(np.int64)), pa.array(added((lengths > common[1:]).astype(np.int64))),
         pa.array(added(members * whole) - n_convs * above - new_bytes), digests(crossing, depth),
         digests(parent_crosses, depth - 1), digests(lengths[left] == depth, depth)], schema=_NODES_ARROW)


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct prefix of ``paths``.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens and ``ending``, the MD5 of the path of
    the conversations that end there (null if none does).
    """
    spark, folder = paths.sparkSession, scratch_path(paths.sparkSession, "prefixes")
    # Copies become one path first, so that none is too frequent for its range.
    distinct = paths.groupBy("path", "sizes").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first_id"))
    distinct.repartitionByRange("path").withColumn("range", F.spark_partition_id()).write.parquet(f"{folder}/paths")
    dealt = spark.read.parquet(f"{folder}/paths")

    common = F.udf(lambda before, after: _common_turns(before, after), "int")
    in_order = Window.orderBy("range")  # one row for each range
    ranges = dealt.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    borders = ranges.select("range", common(F.lag("last").over(in_order), "first").alias("common_before"),
                            common("last", F.lead("first").over(in_order)).alias("common_after"))
    dealt.join(borders, "range").groupBy("range").applyInArrow(_nodes_of_range, _NODES).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes.where("prefix is not null").groupBy("prefix", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("parent_prefix").alias("parent_prefix"),
        F.max("ending").alias("ending")).write.parquet(f"{folder}/joined")
    joined = spark.read.parquet(f"{folder}/joined")
    whole = nodes.where("prefix is null").drop("prefix").unionByName(joined.drop("prefix"), allowMissingColumns=True)
    above = joined.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("joined_id"))
    return whole.join(above, "parent_prefix", "left").select(
        "conv_id", "depth", F.coalesce("joined_id", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ending")


def member_digests(paths: DataFrame) -> DataFrame:
    """(ending, ends_sha256): for each path, the SHA-256 of its conversations' ids in ascending order, comma-joined.

    Ids stream through the digest in sorted order, so that copies of one
    conversation need no memory, however many there are.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, state = None, None
        for batch in batches:
            done = []
            for ending, key in zip(batch["ending"].to_pylist(), batch["conv_id"].to_pylist()):
                if ending == path:
                    state.update(b",%d" % key)
                    continue
                if state:
                    done.append((path, state.hexdigest()))
                path, state = ending, hashlib.sha256(b"" if key is None else b"%d" % key)
            yield pa.RecordBatch.from_pylist([{"ending": e, "ends_sha256": s} for e, s in done], schema=made)
        if state:
            yield pa.RecordBatch.from_pylist([{"ending": path, "ends_sha256": state.hexdigest()}], schema=made)

    made = pa.schema([("ending", pa.binary()), ("ends_sha256", pa.string())])
    return paths.select(F.unhex(F.md5("path")).alias("ending"), "conv_id").repartition("ending") \
        .sortWithinPartitions("ending", "conv_id").mapInArrow(digest, "ending binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of all conversations, from the root without a turn, with a digest of those that end there.

    Null roles and texts count as empty; repeated turns stay turns of their
    own.  Conversations with a null id are one conversation, which is a node's
    smallest member only if it has no other.  Without any conversation there is
    no node.
    """
    staged = scratch_path(turns.sparkSession, "conversation-paths")
    conversation_paths(turns, conversations).write.parquet(staged)
    paths = turns.sparkSession.read.parquet(staged)
    nobody = hashlib.sha256(b"").hexdigest()
    return prefix_nodes(paths).join(member_digests(paths), "ending", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"))
