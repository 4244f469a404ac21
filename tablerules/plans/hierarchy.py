"""Jobs over the category hierarchy (``hier``) and the class graph (``triple``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.functions.expr import node_type
from tablerules.operators import fragments, graph
from tablerules.sources import load
from tablerules.sources.schemas import CATALOGUE_COLUMNS


def whole_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as the bag union of fragments A and B."""
    service = load(spark, data_dir, "service")
    return fragments.recombine([service.where(F.col("fragment") == lab).select(*CATALOGUE_COLUMNS)
                                for lab in ("A", "B")])


def hierarchy_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path down from every root with its root, depth and path text."""
    return graph.expand_hierarchy(load(spark, data_dir, "hier"))


def expanded_report(expanded: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Expanded paths with each node's catalogue name and a node type from its depth,
    sorted by root, depth and node."""
    names = catalogue.select(F.col("service_id").alias("child_id"), "service_name")
    return (expanded.join(names, "child_id", "left")
            .select("child_id", "root_id", "depth", "service_name",
                    node_type(F.col("depth")).alias("node_type"))
            .orderBy("root_id", "depth", "child_id"))


def hierarchy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expanded hierarchy with catalogue names and node types, sorted for reading."""
    return expanded_report(hierarchy_expand(spark, data_dir), whole_catalogue(spark, data_dir))


def subtree_totals(pairs: DataFrame, catalogue: DataFrame, key: str = "service_id",
                   measure: str = "price") -> DataFrame:
    """Per ancestor: ``(node_id, descendants, catalogue_rows, total_price)``.

    ``descendants`` counts the distinct nodes below the node; ``catalogue_rows`` and
    ``total_price`` cover the catalogue rows of the node and of every node below it,
    each node once however many paths lead to it. Catalogue rows are first reduced
    to one line per key, so the pair join sees no repeated keys, and the sums are
    partial aggregates, so a root above most of the tree is no hot group.
    """
    per_node = (catalogue.groupBy(F.col(key).alias("node_id"))
                .agg(F.count(F.lit(1)).alias("_rows"), F.sum(measure).alias("_price")))
    return (pairs.join(per_node, "node_id", "left")
            .groupBy(F.col("ancestor_id").alias("node_id"))
            .agg((F.count(F.lit(1)) - 1).alias("descendants"),
                 F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("catalogue_rows"),
                 F.sum("_price").cast("decimal(20,2)").alias("total_price")))


def hierarchy_rollup_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows and their total list price under every node of the category
    hierarchy that a root reaches, over both fragments, by node id."""
    pairs = graph.descendant_pairs(load(spark, data_dir, "hier"))
    return subtree_totals(pairs, whole_catalogue(spark, data_dir)).orderBy("node_id")


def hierarchy_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural faults: several parents, dangling parents, cycles, unreachable nodes."""
    return graph.hierarchy_problems(load(spark, data_dir, "hier"))


def transitive_inference(spark: SparkSession, data_dir: str, predicate: str = "isA"
                         ) -> DataFrame:
    """Every superclass of every class over the ``predicate`` facts, with chain length."""
    closure = graph.transitive_closure(load(spark, data_dir, "triple"), predicate)
    return closure.orderBy("subclass", "depth", "superclass")


def inherited_facts(spark: SparkSession, data_dir: str, predicate: str = "isA") -> DataFrame:
    """Every property a class has, its own or inherited along ``predicate`` links, with the
    smallest number of links to a class for which it is stated."""
    return graph.inherited_properties(load(spark, data_dir, "triple"), predicate)
