"""Recursive walks over edge tables: hierarchy expansion, transitive inference and
structural checks of a hierarchy.

Each walk is a frontier loop: one distributed join per level, with the new level
checkpointed to the session's checkpoint folder so the plan never grows with the
depth. The driver only asks, once per level, how many rows the frontier has and
whether it closed a cycle. Cycles are never cut silently: a walk that would
repeat a node raises :class:`CycleError`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerules.session import workspace


class CycleError(RuntimeError):
    """The graph has a cycle where the walk requires none."""


def _cut(df: DataFrame) -> DataFrame:
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)


def distinct_edges(edges: DataFrame, parent: str = "parent_id", child: str = "child_id"
                   ) -> DataFrame:
    """Distinct ``(parent, child)`` pairs with a non-NULL child."""
    return edges.where(F.col(child).isNotNull()).select(parent, child).distinct()


def expand_hierarchy(edges: DataFrame, parent: str = "parent_id", child: str = "child_id") -> DataFrame:
    """Every path down from every root: ``(child_id, root_id, depth, path)``.

    Roots are children of edges with a NULL parent (depth 0, path = the id). Each
    edge step adds one to the depth and ``->id`` to the path. A node reached along
    several paths appears once per path; nodes no root reaches are absent.
    """
    e = _cut(distinct_edges(edges, parent, child))
    steps = e.where(F.col(parent).isNotNull()).select(
        F.col(parent).alias("_p"), F.col(child).alias("_c"))
    level = (e.where(F.col(parent).isNull())
             .select(F.col(child).alias("child_id"), F.col(child).alias("root_id"),
                     F.lit(0).alias("depth"), F.col(child).cast("string").alias("path"),
                     F.array(F.col(child)).alias("_seen")))
    level = _cut(level)
    levels = [level]
    while True:
        nxt = (level.join(steps, level["child_id"] == steps["_p"])
               .select(F.col("_c").alias("child_id"), "root_id",
                       (F.col("depth") + 1).alias("depth"),
                       F.concat(F.col("path"), F.lit("->"), F.col("_c").cast("string")).alias("path"),
                       F.array_append(F.col("_seen"), F.col("_c")).alias("_seen"),
                       F.array_contains(F.col("_seen"), F.col("_c")).alias("_loop")))
        nxt = _cut(nxt)
        n, loops = nxt.agg(F.count(F.lit(1)), F.count_if(F.col("_loop"))).first()
        if loops:
            raise CycleError("the hierarchy has a cycle reachable from a root")
        if n == 0:
            break
        level = nxt.drop("_loop")
        levels.append(level)
    return reduce(DataFrame.unionByName, [lv.drop("_seen") for lv in levels])


def transitive_closure(triples: DataFrame, predicate: str = "isA", s: str = "s",
                       p: str = "p", o: str = "o") -> DataFrame:
    """All distinct ``(subclass, superclass, depth)`` linked by a chain of ``depth``
    facts with predicate exactly ``predicate``.

    Chains are joined with chains: once all of up to n facts are known, those of exactly n,
    continued by any known one, give all of up to 2n. So the number of joins grows with the
    logarithm of the longest chain. Each step is reduced to distinct rows, so diamonds do not
    multiply paths. A pair linked by chains of several lengths appears once per length. A
    cycle shows as a class reaching itself and raises.
    """
    level = _cut(triples.where((F.col(p) == predicate) & F.col(s).isNotNull() & F.col(o).isNotNull())
                 .select(F.col(s).alias("subclass"), F.col(o).alias("superclass"),
                         F.lit(1).alias("depth")).distinct())
    known, length = level, 1
    while True:
        n, loops = level.agg(F.count(F.lit(1)),
                             F.count_if(F.col("subclass") == F.col("superclass"))).first()
        if loops:
            raise CycleError(f"the '{predicate}' facts contain a cycle")
        if n == 0:
            return known
        if length > 1:
            known = known.unionByName(level)
        first = level.where(F.col("depth") == length).select(
            "subclass", F.col("superclass").alias("_middle"))
        level = _cut(first.join(known.withColumnRenamed("subclass", "_middle"), "_middle")
                     .select("subclass", "superclass", (F.col("depth") + length).alias("depth")).distinct())
        length *= 2


def inherited_properties(triples: DataFrame, predicate: str = "isA", s: str = "s",
                         p: str = "p", o: str = "o") -> DataFrame:
    """``(subject, predicate, object, distance)`` for every fact a class has, its own
    (distance 0) or stated for a class that links of ``predicate`` lead to.

    Only classes that state something are carried down the links, each reaching a subclass
    once, at its smallest distance. So the walk ends on cycles too, whose classes share
    their properties, and holds no more rows than the result.
    """
    facts = _cut(triples.select(F.col(s).alias("s"), F.col(p).alias("p"), F.col(o).alias("o"))
                 .dropna().distinct())
    links = facts.where(F.col("p") == predicate).select("s", "o")
    stated = facts.where(F.col("p") != predicate)
    frontier = _cut(stated.select(F.col("s").alias("subject"), F.col("s").alias("source"),
                                  F.lit(0).alias("distance")).distinct())
    seen = frontier
    while not frontier.isEmpty():
        frontier = _cut(frontier.join(links, frontier["subject"] == links["o"])
                        .select(F.col("s").alias("subject"), "source",
                                (F.col("distance") + 1).alias("distance")).distinct()
                        .join(seen, ["subject", "source"], "left_anti"))
        seen = _cut(seen.unionByName(frontier))
    return (seen.join(stated, seen["source"] == stated["s"])
            .groupBy("subject", F.col("p").alias("predicate"), F.col("o").alias("object"))
            .agg(F.min("distance").alias("distance")))


def _reached(e: DataFrame, parent: str, child: str) -> DataFrame:
    """Distinct nodes reachable from the roots (roots included), visiting each once."""
    steps = e.where(F.col(parent).isNotNull()).select(
        F.col(parent).alias("_p"), F.col(child).alias("_c"))
    frontier = _cut(e.where(F.col(parent).isNull()).select(F.col(child).alias("node"))
                    .distinct())
    seen = frontier
    while True:
        nxt = (frontier.join(steps, frontier["node"] == steps["_p"])
               .select(F.col("_c").alias("node")).distinct()
               .join(seen, "node", "left_anti"))
        nxt = _cut(nxt)
        if nxt.isEmpty():
            break
        seen = _cut(seen.unionByName(nxt))
        frontier = nxt
    return seen


def descendant_pairs(edges: DataFrame, parent: str = "parent_id", child: str = "child_id") -> DataFrame:
    """Distinct ``(ancestor_id, node_id)`` over the nodes reached from the roots: each
    node paired with itself and with every node below it.

    Unlike the path walk, a node below two parents is paired with each ancestor
    once, so the result is bounded by the pairs, never by the number of paths. Each
    level keeps only distinct pairs. A cycle reachable from a root raises
    :class:`CycleError`; nodes no root reaches are absent.
    """
    e = _cut(distinct_edges(edges, parent, child))
    reached = _reached(e, parent, child)
    steps = (e.where(F.col(parent).isNotNull())
             .join(reached.select(F.col("node").alias(parent)), parent, "left_semi")
             .select(F.col(parent).alias("_p"), F.col(child).alias("_c")))
    frontier = _cut(reached.select(F.col("node").alias("ancestor_id"),
                                   F.col("node").alias("node_id")))
    levels = [frontier]
    while True:
        nxt = _cut(frontier.join(steps, frontier["node_id"] == steps["_p"])
                   .select("ancestor_id", F.col("_c").alias("node_id")).distinct())
        n, loops = nxt.agg(F.count(F.lit(1)),
                           F.count_if(F.col("ancestor_id") == F.col("node_id"))).first()
        if loops:
            raise CycleError("the hierarchy has a cycle reachable from a root")
        if n == 0:
            break
        levels.append(nxt)
        frontier = nxt
    return reduce(DataFrame.unionByName, levels).distinct()


def _peel(steps: DataFrame) -> DataFrame:
    """``steps`` (``_p`` to ``_c``) without those that cannot lie on a cycle, because nothing
    leads to their start or on from their end."""
    steps = _cut(steps)
    n = steps.count()
    while True:
        has_in = steps.select(F.col("_c").alias("_p")).distinct()
        has_out = steps.select(F.col("_p").alias("_c")).distinct()
        steps = _cut(steps.join(has_in, "_p", "left_semi").join(has_out, "_c", "left_semi"))
        m = steps.count()
        if m == n:
            return steps
        n = m


def _colours(steps: DataFrame) -> DataFrame:
    """``(node, colour)``: the largest node from which each node can be reached, itself
    included."""
    colours = _cut(steps.select(F.explode(F.array("_p", "_c")).alias("node")).distinct()
                   .select("node", F.col("node").alias("colour")))
    total = None
    while True:
        offered = (steps.join(colours.withColumnRenamed("node", "_p"), "_p")
                   .select(F.col("_c").alias("node"), "colour"))
        colours = _cut(colours.unionByName(offered).groupBy("node")
                       .agg(F.max("colour").alias("colour")))
        now = colours.agg(F.sum(F.col("colour").cast("decimal(38,0)"))).first()[0]
        if now == total:  # colours only ever grow
            return colours
        total = now


def _cycle_nodes(e: DataFrame, parent: str, child: str) -> DataFrame:
    """Nodes from which a chain of edges leads back to themselves.

    They are found as strongly connected components, with one row per node and never one
    per pair: a node takes the largest node that reaches it as its colour, and those of a
    colour that lead back to that largest node are on a cycle with it. Steps between
    colours lie on no cycle. What is left is coloured again.
    """
    steps = _peel(e.where(F.col(parent).isNotNull())
                  .select(F.col(parent).alias("_p"), F.col(child).alias("_c")))
    found = [steps.select(F.col("_p").alias("node_id")).limit(0)]
    while not steps.isEmpty():
        colours = _colours(steps)
        inner = _cut(steps.join(colours.withColumnRenamed("node", "_p"), "_p")
                     .join(colours.withColumnRenamed("node", "_c"), ["_c", "colour"]))
        frontier = _cut(inner.where("_c = colour").select(F.col("_p").alias("_c")).distinct())
        cyclic = frontier
        while not frontier.isEmpty():
            frontier = _cut(inner.join(frontier, "_c").select(F.col("_p").alias("_c")).distinct()
                            .join(cyclic, "_c", "left_anti"))
            cyclic = _cut(cyclic.unionByName(frontier))
        found.append(cyclic.select(F.col("_c").alias("node_id")))
        steps = _peel(inner.where("_p <> colour and _c <> colour").select("_p", "_c")
                      .join(cyclic, "_c", "left_anti")
                      .join(cyclic.withColumnRenamed("_c", "_p"), "_p", "left_anti"))
    return reduce(DataFrame.unionByName, found)


def hierarchy_problems(edges: DataFrame, parent: str = "parent_id", child: str = "child_id") -> DataFrame:
    """Structural faults, one row per ``(node_id, problem)``: ``several_parents``,
    ``dangling_parent``, ``cycle`` and ``unreachable``."""
    e = _cut(distinct_edges(edges, parent, child))
    several = (e.where(F.col(parent).isNotNull()).groupBy(child)
               .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
               .select(F.col(child).alias("node_id"), F.lit("several_parents").alias("problem")))
    children = e.select(F.col(child).alias("node_id")).distinct()
    dangling = (e.where(F.col(parent).isNotNull()).select(F.col(parent).alias("node_id"))
                .distinct().join(children, "node_id", "left_anti")
                .select("node_id", F.lit("dangling_parent").alias("problem")))
    reached = _reached(e, parent, child)
    unreachable = (children.join(reached.select(F.col("node").alias("node_id")), "node_id",
                                 "left_anti")
                   .select("node_id", F.lit("unreachable").alias("problem")))
    cycles = (_cycle_nodes(e, parent, child)
              .select("node_id", F.lit("cycle").alias("problem")))
    return reduce(DataFrame.unionByName, [several, dangling, cycles, unreachable])
