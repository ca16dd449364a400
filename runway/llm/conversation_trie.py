"""Shared beginnings of conversations as a prefix trie, and what caching them saves.

A node stands for a sequence of turns that one or more conversations begin with.
It is known by the smallest of these conversations and its depth. Nodes with the
same smallest conversation form a chain, each the parent of the next, so the trie is
a tree of chains.

Sums over subtrees come from an Euler tour of that tree: every chain has an arc
that enters it and one that leaves it, and each arc knows the next. No task could
walk such a tour, so all arcs learn at once what lies behind them: each adds what its
next arc knows and takes over that one's next, which doubles its reach. What
entering knows more than leaving is the chain's subtree.

Turns travel as hashes, never as texts. A conversation with very many turns is
worked on in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.sources.staging import Staging

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BITS = 12  # rows of one conversation and ids of one digest are handled 4096 at a time
BUCKETS = 1024  # that the chains below one other chain are dealt into


def running(rows: DataFrame, group: str, place: Column, order: list, totals: dict[str, Column], total: Callable = F.sum, add: Callable = Column.__add__) -> DataFrame:
    """``rows`` with each total over the rows of its group up to and including the own.

    ``place`` is a whole number by which rows are cut into blocks, ``order`` sorts
    those of one block. Only one block's rows and the sums of a group's blocks
    have to be sorted in one task.
    """
    cut = rows.withColumn("block", F.coalesce(F.shiftright(place.cast("long"), BLOCK_BITS), F.lit(-(1 << 62))))
    blocks = cut.groupBy(group, "block").agg(*[total(c).alias(n) for n, c in totals.items()])
    earlier = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(group, "block", *[F.coalesce(total(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in totals])
    within = Window.partitionBy(group, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = cut.withColumns({n: total(c).over(within) for n, c in totals.items()}).join(blocks, [group, "block"])
    return summed.withColumns({n: add(F.col(n), F.col(f"_{n}")) for n in totals}).drop("block", *[f"_{n}" for n in totals])


def coded_turns(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, place, code, more, words``: turns in order, from 1, as two hashes and a number of words.

    Null roles and texts are empty. A null turn comes first; equal turns are put in
    order by their hashes. Rows without a conversation are left out.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    turns = conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.xxhash64(*said).alias("code"),
        F.xxhash64(F.lit(1), *reversed(said)).alias("more"), F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"))
    return running(turns, "conv_id", F.col("turn"), ["turn", "code", "more"], {"place": F.lit(1)}).select("conv_id", "place", "code", "more", "words")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the key of the sequence that ends there, and of the one before it."""
    # Two hashes that depend on the place: their sums tell sequences apart.
    own = {"x": F.xxhash64("place", "code", "more"), "y": F.xxhash64("more", "place", "code")}
    keyed = turns.withColumns({f"own_{n}": c for n, c in own.items()})
    keyed = running(keyed, "conv_id", F.col("place"), ["place"], {n: F.col(f"own_{n}") for n in own}, F.bit_xor, Column.bitwiseXOR)
    before = F.struct(*[F.col(n).bitwiseXOR(F.col(f"own_{n}")).alias(n) for n in own])
    return keyed.select("conv_id", "place", "words", F.struct("x", "y").alias("key"), before.alias("parent"))


def _digests(ends: DataFrame) -> DataFrame:
    """``key, ends_sha256``: the digest of each key's ``conv_id`` values in ascending order.

    Ids are joined in blocks first. A task reads the blocks of a key one after
    another, so the number of ids does not matter to its memory.
    """
    blocks = ends.groupBy("key", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches):
        last, digest = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*[batch.column(c).to_pylist() for c in ("x", "y", "ids")], strict=True):
                if (x, y) == last:
                    digest.update(b",")
                else:
                    done += [(last, digest)] if last else []
                    last, digest = (x, y), hashlib.sha256()
                digest.update(ids.encode())
            yield from _finished(done)
        yield from _finished([(last, digest)] if last else [])

    ordered = blocks.repartition("key").sortWithinPartitions("key", "block").select("key.x", "key.y", "ids")
    return ordered.mapInArrow(run, "x long, y long, ends_sha256 string").select(F.struct("x", "y").alias("key"), "ends_sha256")


def _finished(digests: list):
    if digests:
        keys, found = zip(*digests, strict=True)
        x, y = zip(*keys, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y), pa.array([d.hexdigest() for d in found])], ["x", "y", "ends_sha256"])


def _tour(chains: DataFrame) -> DataFrame:
    """``arc, next, leaves, saved`` for both arcs of every chain.

    Chains below another follow each other by bucket and id. So even if nearly
    all hang from one, they are sorted in many tasks.
    """
    dealt = chains.withColumn("bucket", F.pmod(F.xxhash64("conv_id"), F.lit(BUCKETS)))
    below = dealt.where("above is not null")
    within = F.lead("conv_id").over(Window.partitionBy("above", "bucket").orderBy("conv_id"))
    firsts = below.groupBy("above", "bucket").agg(F.min("conv_id").alias("first"))
    buckets = firsts.withColumn("then", F.lead("first").over(Window.partitionBy("above").orderBy("bucket")))
    sisters = below.withColumn("sister", within).join(buckets, ["above", "bucket"]).select("conv_id", F.coalesce("sister", "then").alias("sister"))
    inner = firsts.groupBy(F.col("above").alias("conv_id")).agg(F.min(F.struct("bucket", "first"))["first"].alias("inner"))
    arc = lambda conv, leaves: F.struct(conv.alias("conv_id"), F.lit(leaves).alias("leaves"))
    known = chains.join(inner, "conv_id", "left").join(sisters, "conv_id", "left")
    enter, leave = arc(F.col("conv_id"), False), arc(F.col("conv_id"), True)
    into = F.when(F.col("inner").isNotNull(), arc(F.col("inner"), False)).otherwise(leave)
    onward = F.when(F.col("sister").isNotNull(), arc(F.col("sister"), False)).when(F.col("above").isNotNull(), arc(F.col("above"), True))
    both = [F.struct(enter.alias("arc"), into.alias("next"), "leaves", "saved"), F.struct(leave.alias("arc"), onward.alias("next"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))]
    return known.select(F.inline(F.array(*both)))


def _sums_behind(stage: Staging, arcs: DataFrame) -> DataFrame:
    """``arcs`` with the sums from each arc to the end of the tour.

    The number of rounds grows with the logarithm of the tour's length. A round is
    written out, so that lost executors repeat only that one.
    """
    current, turn = stage.put("tour0", arcs), 0
    while not current.where("next is not null").isEmpty():
        later = current.select(F.col("arc").alias("next"), F.col("next").alias("after"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
        moved = current.where("next is not null").join(later, "next").select("arc", F.col("after").alias("next"), (F.col("leaves") + F.col("more_leaves")).alias("leaves"), (F.col("saved") + F.col("more_saved")).alias("saved"))
        turn += 1
        current = stage.put(f"tour{turn}", moved.unionByName(current.where("next is null")))
        stage.drop(f"tour{turn - 1}")
    return current


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``turns``, as ``coded_turns`` gives them.

    ``conversations`` lists every ``conv_id`` once, those without turns, too. Columns:
    ``conv_id`` (the smallest member) and ``depth``, which identify a node;
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in the subtree, the node itself included),
    ``saved_tokens`` (words that need not be read again in the subtree, if each
    node is read for one member only) and ``ends_sha256`` (SHA-256 of the ids of the
    conversations that end at the node, ascending, joined by commas). Without
    conversations there are no rows.
    """
    stage = Staging(spark)
    prefixes = stage.put("prefixes", _prefixes(turns))
    origin = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    nodes = prefixes.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("place").alias("depth"), F.count("*").alias("n_convs"), F.min("words").alias("words"), F.min("parent").alias("parent"))
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(origin.alias("key"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("words"), F.lit(None).cast("struct<x: bigint, y: bigint>").alias("parent"))
    nodes = stage.put("nodes", nodes.unionByName(root))

    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(parents, "parent", "left").drop("parent")
    children = linked.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    linked = linked.join(children, ["conv_id", "depth"], "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "saved": (F.col("n_convs") - 1) * F.col("words")})
    linked = stage.put("linked", linked.drop("words"))

    top = F.min(F.struct("depth", "parent_conv_id"))
    chains = linked.groupBy("conv_id").agg(top.alias("top"), F.count_if(F.col("n_children") == 0).alias("leaves"), F.sum("saved").alias("saved"))
    chains = stage.put("chains", chains.select("conv_id", F.col("top.parent_conv_id").alias("above"), (F.col("top.depth") - 1).alias("depth"), "leaves", "saved"))
    behind = _sums_behind(stage, _tour(chains))
    sign = F.when(F.col("arc.leaves"), -1).otherwise(1)
    subtrees = behind.groupBy("arc.conv_id").agg(F.sum(sign * F.col("leaves")).alias("leaves"), F.sum(sign * F.col("saved")).alias("saved"))

    # A node's subtree is the rest of its chain with all that hangs from there.
    hanging = chains.where("above is not null").select("conv_id", "above", "depth").join(subtrees, "conv_id")
    hanging = hanging.groupBy(F.col("above").alias("conv_id"), "depth").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    whole = linked.join(hanging, ["conv_id", "depth"], "left")
    own = {"n_leaves": (F.col("n_children") == 0).cast("long") + F.coalesce("more_leaves", F.lit(0)), "saved_tokens": F.col("saved") + F.coalesce("more_saved", F.lit(0))}
    whole = running(whole, "conv_id", -F.col("depth"), [F.desc("depth")], own)

    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("place", "key"))["key"].alias("key"))
    ends = conversations.select("conv_id").join(last, "conv_id", "left").withColumn("key", F.coalesce("key", origin))
    ended = whole.join(_digests(ends), "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    return ended.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def conversation_trie(spark: SparkSession, conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The prefix trie of a table with one row for each turn (see ``prefix_trie``)."""
    turns = Staging(spark).put("turns", coded_turns(conversations, conv_id, turn, role, text))
    return prefix_trie(spark, turns, turns.select("conv_id").distinct())
