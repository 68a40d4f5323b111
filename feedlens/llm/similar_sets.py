"""Components of similar word-shingle sets, without comparing all pairs of a group.

A caller posts every set into lists such that two linked sets meet in at least one
list. This module finds the components of the links exactly:

* Each list has a pivot, and its other members are compared with that first. Members
  that link with their pivot share its component; only members left outside are
  compared with others, pair by pair while a group is small.
* In a large group, sets are described by what they lack of the group's centre and what
  they add to it. The overlap of two sets follows from the overlap of these
  differences. Sets close to the centre link by that sum alone; any other link needs
  a number of common differences, so members meet again in lists of those. Long lists
  are groups with a centre of their own, which their common difference belongs to.

Thus a group of near copies costs as much as its differences, not as its pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.config import saved
from feedlens.llm.hashing import mixed, shingles
from feedlens.llm.tables import map_slices
from feedlens.operators.graph import connected_components

#: Groups and lists of up to this many members are compared pair by pair.
SMALL_GROUP = 64
#: Members that a group's centre is taken from, on average.
CENTRE_SAMPLE = 32
#: Lists of documents to fetch are broadcast up to this length.
BROADCAST_ROWS = 500_000


class Similarity(NamedTuple):
    """Sets link from this Jaccard index on: ``part / whole``, in whole numbers."""

    part: int
    whole: int

    def linked(self, size_a: str, size_b: str, shared: F.Column) -> F.Column:
        """Whether sets of these sizes with this overlap link."""
        return ((self.part + self.whole) * shared
                >= self.part * (F.col(size_a) + F.col(size_b)))


def fingerprint(found: np.ndarray) -> int:
    """64-bit fingerprint of a set of shingle hashes."""
    total = np.add.reduce(mixed(found ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)
    return int(mixed(np.array([total + np.uint64(len(found))]))[0].astype(np.int64))


def from_sets(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, width: int,
              describe: Callable[[list[np.ndarray]], list[pa.Array]], schema: str) -> DataFrame:
    """``node`` and the columns that ``describe`` makes of the sets of the ``wanted`` nodes,
    which are computed again from one text of each.

    The texts stay where they are read: long lists of nodes are looked up in parts, with
    one pass over ``docs`` for each.
    """
    wanted = saved(nodes.join(wanted.distinct(), "node").select("node", "doc_id"))
    names = ["node", *(column.split()[0] for column in schema.split(", "))]

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shingles(t or "", width) for t in batch.column("text").to_pylist()]
        keep = [i for i, (f, n) in enumerate(zip(found, batch.column("node").to_pylist()))
                if fingerprint(f) == n]
        return pa.RecordBatch.from_arrays(
            [batch.column("node").take(pa.array(keep, pa.int64())),
             *describe([found[i] for i in keep])], names)

    parts = -(-wanted.count() // BROADCAST_ROWS) or 1
    texts = []
    for part in range(parts):
        some = F.broadcast(wanted.where(F.pmod(F.xxhash64("node"), F.lit(parts)) == part))
        # Rows that share an id and a text give the same set; one of them is enough.
        texts.append(docs.join(some, docs["doc_id"].eqNullSafe(some["doc_id"])).select("node", "text"))
    return map_slices(reduce(DataFrame.union, texts), sets, f"node long, {schema}")


class SetGraph:
    """The distinct shingle sets of ``docs`` and the links found between them so far.

    ``docs`` has ``doc_id, text``; ``nodes`` has a row ``node, doc_id, size`` for each
    distinct set, by fingerprint. ``likely`` keeps those rows of a table of pairs (``a,
    b, a_size, b_size``) that may link and adds ``bound``, what their overlap may be;
    every pair it keeps is confirmed on whole sets.
    """

    def __init__(self, docs: DataFrame, nodes: DataFrame, width: int, near: Similarity,
                 likely: Callable[[DataFrame], DataFrame]):
        self.docs, self.nodes, self.width, self.near = docs, nodes, width, near
        self._likely = likely
        self._component: DataFrame | None = None

    def components(self, postings: DataFrame) -> DataFrame:
        """``id, component`` of every set that links with another one.

        ``postings`` are rows ``token, node, early``: linked sets meet in the list of
        one token at least, and one of them has its ``early`` flag there.
        """
        pairs = saved(self._sized(_pivots(postings)))
        possible = saved(self.likely(pairs))
        # Every member is first compared with the closest of its pivots only.
        closest = possible.groupBy("b").agg(
            F.max_by(F.struct("a", "a_size", "b_size"),
                     F.struct(F.col("bound") - F.greatest("a_size", "b_size"), "a")).alias("pair"))
        self._confirm(closest.select("b", "pair.*"))
        self._confirm(self._apart(possible))

        member = self._labelled(pairs).select(
            F.col("a").alias("pivot"), "b", "b_size", "early", "b_component",
            F.col("a_component").alias("home"))
        outside = F.col("b_component") != F.col("home")
        groups = saved(member.groupBy("pivot").agg(F.count(F.lit(1)).alias("members"),
                                              F.max(outside).alias("open"))
                  .where("open").select("pivot", "members"))
        if groups.isEmpty():
            return self._component
        member = saved(member.join(groups, "pivot"))
        large = saved(_merged_groups(member.where(F.col("members") > SMALL_GROUP)))
        self._confirm(saved(self.likely(_outside_pairs(
            member.where(F.col("members") <= SMALL_GROUP), self.near))))
        while not large.isEmpty():
            large = self._compare_differences(large)
        return self._component

    def likely(self, pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` whose sizes allow a link and that ``likely`` keeps."""
        fitting = self.near.linked("a_size", "b_size", F.least("a_size", "b_size"))
        return self._likely(pairs.where(fitting))

    def _sized(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with the sizes of ``a`` and ``b``."""
        size = lambda name: self.nodes.select(F.col("node").alias(name),
                                              F.col("size").alias(f"{name}_size"))
        return pairs.join(size("a"), "a").join(size("b"), "b")

    def _labelled(self, pairs: DataFrame, names: tuple[str, ...] = ("a", "b")) -> DataFrame:
        """``pairs`` with the component of each named set, itself if it has no link."""
        for name in names:
            known = self._component.select(F.col("id").alias(name),
                                           F.col("component").alias(f"{name}_component"))
            pairs = pairs.join(known, name, "left").withColumn(
                f"{name}_component", F.coalesce(f"{name}_component", name))
        return pairs

    def _apart(self, pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` whose sets are not yet in one component."""
        return saved(self._labelled(pairs).where("a_component <> b_component"))

    def _add(self, links: DataFrame) -> None:
        """Take in links, rows ``a, b``: merge the components that they connect."""
        spark, known = self.docs.sparkSession, self._component
        if known is not None:
            links = self._apart(links).select(F.col("a_component").alias("a"),
                                              F.col("b_component").alias("b"))
            if links.isEmpty():
                return
        ends = links.select(F.col("a").alias("id")).union(links.select("b"))
        merged = connected_components(spark, ends, links.withColumnsRenamed({"a": "src", "b": "dst"}))
        if known is not None:
            merged = saved(merged)
            now = merged.select(F.col("id").alias("component"), F.col("component").alias("now"))
            merged = (known.join(now, "component", "left")
                      .select("id", F.coalesce("now", "component").alias("component"))
                      .union(merged.join(known, "id", "left_anti")))
        self._component = saved(merged)

    def _confirm(self, pairs: DataFrame) -> None:
        """Take in those of ``pairs`` that link, by comparing the sets themselves."""
        if self._component is not None and pairs.isEmpty():
            return
        pairs = pairs.select("a", "b", "a_size", "b_size")
        known = self._sets(pairs.select(F.col("a").alias("node")).union(pairs.select("b")))
        side = lambda name: known.select(F.col("node").alias(name),
                                         F.col("tokens").alias(f"{name}_set"))
        shared = F.size(F.array_intersect("a_set", "b_set")).cast("long")
        self._add(saved(pairs.join(side("a"), "a").join(side("b"), "b")
                  .where(self.near.linked("a_size", "b_size", shared))
                  .select("a", "b")))

    def _sets(self, wanted: DataFrame) -> DataFrame:
        """``node, tokens`` of the wanted nodes."""
        return from_sets(self.docs, self.nodes, wanted, self.width, lambda found: [
            pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64()))], "tokens array<long>")

    def _compare_differences(self, members: DataFrame) -> DataFrame:
        """Take in all links between the members of each group.

        ``members`` are rows ``group, node``. Links within lists too long for pairs are
        left to the next step: those lists are returned as groups.
        """
        part, whole = self.near
        apart = saved(self._differences(members))
        # With a centre of c shingles, costs x and y, and s common differences, two sets
        # link from (part + whole) * s >= x + y - slack on, slack being (whole - part) * c.
        best = apart.groupBy("group").agg(F.min(F.struct("cost", "node")).alias("best"))
        apart = saved(apart.join(best, "group").select(
            "group", "node", "cost", "slack", "marks", F.col("best.cost").alias("least"),
            F.col("best.node").alias("centre"),
            (F.col("cost") + F.col("best.cost") > F.col("slack")).alias("outside")))
        self._add(apart.where(~F.col("outside") & (F.col("node") != F.col("centre")))
                  .select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct())

        # A link has one set outside at least. Seen from the cheaper set, the other one
        # costs no less, and more than what any set inside costs.
        common = lambda other: F.greatest(F.lit(1), F.ceil(
            (F.col("cost") + other - F.col("slack")) / (part + whole)))
        dearer = F.greatest(F.col("cost"), F.col("slack") - F.col("least") + 1)
        cheaper = F.greatest(F.col("least"), F.ceil(
            (F.col("cost") - F.col("slack")) * part / whole))
        prefix = lambda other: F.greatest(F.lit(0), F.size("marks") - common(other) + 1)
        posted = (apart.withColumn("soon", prefix(dearer))
                  .withColumn("last", F.when(F.col("outside"), F.greatest(
                      "soon", prefix(cheaper))).otherwise(F.col("soon")))
                  .select("node", "soon", F.posexplode(F.slice("marks", F.lit(1), F.col("last").cast("int")))
                          .alias("place", "token"))
                  .select("token", "node", (F.col("place") < F.col("soon")).alias("early")))
        posted = saved(self._labelled(posted, ("node",)))
        lists = (posted.groupBy("token").agg(
            F.count(F.lit(1)).alias("members"), F.max("early").alias("early_one"),
            F.min("node_component").alias("low"), F.max("node_component").alias("high"))
            .where("early_one and low < high").select("token", "members"))
        posted = saved(posted.join(lists, "token"))
        short = posted.where(F.col("members") <= SMALL_GROUP)
        side = lambda name: short.select("token", *[F.col(c).alias(f"{name}{c[4:]}") for c in
                                                    ("node", "node_component")],
                                         F.col("early").alias(f"{name}_early"))
        pairs = (side("a").join(side("b"), "token")
                 .where("a < b and a_component <> b_component and (a_early or b_early)")
                 .select("a", "b").distinct())
        self._confirm(saved(self.likely(self._sized(pairs))))
        return (saved(posted.where(F.col("members") > SMALL_GROUP)
                .select(F.col("token").alias("group"), "node")))

    def _differences(self, members: DataFrame) -> DataFrame:
        """``group, node, cost, slack, marks`` of every member.

        ``marks`` name the shingles that the set adds to the centre of its group and,
        after those, the ones that it lacks; equal differences of one group have equal
        marks. The centre has the shingles of most members of a sample: any centre gives
        right results, a good one gives few differences.
        """
        part, whole = self.near
        known = saved(members.join(self._sets(members.select("node")), "node"))
        sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
        drawn = F.pmod(F.xxhash64("node", "group"), F.col("members")) < CENTRE_SAMPLE
        sampled = (known.join(sizes, "group").where(drawn)
                   .groupBy("group").agg(F.collect_list("tokens").alias("sets")))

        def centres(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = []
            for sets in batch.column("sets").to_pylist():
                tokens, counts = np.unique(np.concatenate([np.array(s, np.int64) for s in sets]),
                                           return_counts=True)
                found.append(tokens[2 * counts > len(sets)])
            return pa.RecordBatch.from_arrays(
                [batch.column("group"), pa.array(found, pa.list_(pa.int64()))],
                ["group", "centre"])

        def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
            costs, slacks, marks = [], [], []
            groups = batch.column("group").to_numpy()
            for group, centre, tokens in zip(groups, batch.column("centre"), batch.column("tokens")):
                centre = (np.zeros(0, np.int64) if not centre.is_valid
                          else centre.values.to_numpy(zero_copy_only=False))
                tokens = tokens.values.to_numpy(zero_copy_only=False)
                adds = np.setdiff1d(tokens, centre).view(np.uint64)
                lacks = np.setdiff1d(centre, tokens).view(np.uint64)
                costs.append(part * len(adds) + whole * len(lacks))
                slacks.append((whole - part) * len(centre))
                key = mixed(np.array([group]).view(np.uint64))
                marks.append(np.concatenate([np.sort(mixed(adds ^ key)),
                                             np.sort(mixed(~lacks ^ key))]).view(np.int64))
            return pa.RecordBatch.from_arrays(
                [batch.column("group"), batch.column("node"), pa.array(costs, pa.int64()),
                 pa.array(slacks, pa.int64()), pa.array(marks, pa.list_(pa.int64()))],
                ["group", "node", "cost", "slack", "marks"])

        centre = saved(map_slices(sampled, centres, "group long, centre array<long>"))
        return map_slices(known.join(centre, "group", "left").select("group", "node", "centre", "tokens"),
                          compare, "group long, node long, cost long, slack long, marks array<long>")


def _pivots(postings: DataFrame) -> DataFrame:
    """``a`` (pivot), ``b`` (member), ``early`` for every pair that shares a list.

    The pivot is the smallest node among those with an early flag; lists without one
    are skipped. The postings are by far the largest table here, so they move once.
    """
    first = F.min(F.when(F.col("early"), F.col("node"))).over(Window.partitionBy("token"))
    return (postings.withColumn("a", first).where("node <> a")
            .groupBy("a", F.col("node").alias("b")).agg(F.max("early").alias("early")))


def _merged_groups(member: DataFrame) -> DataFrame:
    """``group, node`` of the members of large groups, without one group for each pivot.

    A pivot that is itself a member of other groups takes the first of their components
    as its group, so the many lists of a group of near copies become one group.
    """
    above = member.groupBy(F.col("b").alias("pivot")).agg(F.min("home").alias("above"))
    return (member.join(above, "pivot", "left")
            .select(F.least("home", "above").alias("group"), F.col("b").alias("node")).distinct())


def _outside_pairs(member: DataFrame, near: Similarity) -> DataFrame:
    """``a, b`` of the members of one pivot that may still link.

    Members already in their pivot's component have their answer; only the others
    are paired, with each other and with the former.
    """
    outside = member.where("b_component <> home").select(
        "pivot", F.col("b").alias("a"), F.col("b_size").alias("a_size"),
        F.col("early").alias("a_early"), F.col("b_component").alias("a_component"))
    return (outside.join(member, "pivot")
            .where((F.col("a_component") != F.col("b_component"))
                   & (F.col("a_early") | F.col("early"))
                   & near.linked("a_size", "b_size", F.least("a_size", "b_size"))
                   & ((F.col("b_component") == F.col("home")) | (F.col("a") < F.col("b"))))
            .select("a", "b", "a_size", "b_size").distinct())


def label_rows(rows: DataFrame, nodes: DataFrame, component: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of ``rows`` (``doc_id, node, size``), from
    the ``component`` of their sets: the smallest id of any row in it."""
    found = saved(nodes.join(component.withColumnRenamed("id", "node"), "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component")))
    smallest = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = found.join(smallest, "component").select("node", "component_id")
    return rows.join(named, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"))
