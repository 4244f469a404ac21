"""Mixes documents so that each source reaches its target share.

The mix is measured in blocks of equally many words. Sainte-Laguë apportionment gives every
source a whole number of blocks by its target: each block goes to the source with the
highest quotient of target and twice the blocks it has, plus one. A source's documents lie in
shards of bounded size, which share its blocks in the same way. Within a shard the blocks
are laid over the documents in a seeded order and the first ones are taken; a shard that
gives more words than it has begins again from its first document.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerules.llm.common import keep, map_texts
from tablerules.operators.prefix import RANGE, dense_position, in_ranges

WEIGHTS = (5, 2, 1)      # of the sources in order, repeating
SHARE = 1.5              # words of the mix for each word of the documents
REPEATS = 2              # times that a document is taken at most
BLOCK = 16               # words
SHARD_ROWS = 50_000
SEED = 3


def _sizes():
    return lambda texts: [[len(t.split()) for t in texts]]


def targets(sources: DataFrame) -> DataFrame:
    """``sources`` (``size``, ``weight``) with ``target``: the words the mix should take.

    Sources share ``SHARE`` times all words by weight. One that would get more than
    ``REPEATS`` times its size gets just that, and the others share the rest, until no
    source is above.
    """
    full, bound = F.lit(False), REPEATS * F.col("size")
    total = SHARE * (sources.agg(F.sum("size")).first()[0] or 0)
    known = -1
    while True:
        held = sources.select("weight", bound.alias("most"), full.alias("full")).agg(
            F.count_if("full").alias("n"), F.sum(F.when(F.col("full"), F.col("most"))).alias("most"),
            F.sum(F.when(~F.col("full"), F.col("weight"))).alias("weight")).first()
        each = (total - (held.most or 0)) / held.weight if held.weight else 0.0
        if held.n == known:
            return sources.withColumn("target", F.when(full, bound.cast("double"))
                                      .otherwise(F.lit(each) * F.col("weight")))
        known, full = held.n, full | (F.lit(each) * F.col("weight") > bound)


def apportion(parties: DataFrame, group: list[str], votes: str, seats: str, order: str) -> DataFrame:
    """``parties`` with ``quota``: how many of its group's ``seats`` each gets by its
    ``votes`` under Sainte-Laguë; equal quotients go by ``order``.

    With n parties, a quota is at least the rounded share of n/2 seats fewer and at most
    that of n/2 seats more. Only the seats between, about 2n in a group, are ranked by their quotients.
    """
    every = Window.partitionBy(*group)
    share = F.col(votes) / F.greatest(F.sum(votes).over(every), F.lit(1e-300))
    half = F.count("*").over(every) / 2 + 1
    bounds = parties.withColumn(
        "least", F.floor(share * F.greatest(F.col(seats) - half, F.lit(0)) + 0.5)).withColumn(
        "most", F.floor(share * (F.col(seats) + half) + 0.5)).withColumn(
        "open", F.col(seats) - F.sum("least").over(every))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("quotient"), order, "seat"))
    more = (bounds.where("most > least").withColumn("seat", F.explode(F.expr("sequence(least + 1, most)")))
            .withColumn("quotient", F.col(votes) / (2 * F.col("seat") - 1))
            .withColumn("rank", rank).where("rank <= open").groupBy(*group, order).agg(F.count("*").alias("more")))
    return (bounds.join(more, list(dict.fromkeys([*group, order])), "left")
            .withColumn("quota", F.col("least") + F.coalesce("more", F.lit(0)))
            .drop("least", "most", "open", "more"))


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Words are separated by ASCII white
    space. Sources, in order of their code points and null last, weigh 5, 2 and 1 in turn.
    The words taken from a source differ from its target by about half a block; no document
    is taken more than twice. Null texts have size 0, and nothing is taken of them. Repeated
    rows and rows without an id are documents of their own. The same rows give the same mix.

    Columns: doc_id, size, source_size, target (of the source), taken.
    """
    spark = docs.sparkSession
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    sizes = keep(spark, map_texts(
        docs.select(F.col("doc_id").cast("long"), "source", "text", place.alias("place")),
        "size long", _sizes, drop=("text",)), "sizes")

    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs"))
    sources = sources.withColumn("unnamed", F.col("source").isNull())
    order = ["unnamed", "source"]
    sources = dense_position(in_ranges(sources, order), "number", order, F.col(RANGE))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.col("number") - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    sources = keep(spark, targets(sources.withColumn("weight", weight)), "targets")
    blocks = ceil((sources.agg(F.sum("target")).first()[0] or 0) / BLOCK - 0.5)
    sources = keep(spark, apportion(
        sources.withColumn("blocks", F.lit(blocks)).withColumn("mix", F.lit(0)), ["mix"], "target", "blocks", "number")
        .select("source", "number", "target", F.col("size").alias("source_size"), "quota",
                F.ceil(F.col("docs") / SHARD_ROWS).alias("shards")), "quotas")

    dealt = sizes.join(sources, sizes.source.eqNullSafe(sources.source)).drop("source").withColumn(
        "shard", F.pmod("place", "shards"))
    shards = dealt.groupBy("number", "shard", "quota").agg(F.sum("size").alias("shard_size"))
    shards = keep(spark, apportion(shards.withColumnRenamed("quota", "blocks"), ["number"], "shard_size", "blocks", "shard")
                  .select("number", "shard", "shard_size", "quota"), "shards")
    before = F.sum("size").over(Window.partitionBy("number", "shard").orderBy("place", "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, -1))
    laid = (dealt.drop("quota").withColumn("before", F.coalesce(before, F.lit(0)))
            .join(shards, ["number", "shard"]))

    def part(turn: int):
        """Words of the document among the first ``quota`` blocks, in the shard's n-th turn."""
        left = F.col("quota") * BLOCK - turn * F.col("shard_size") - F.col("before")
        return F.greatest(F.lit(0), F.least(F.col("size"), left))

    return laid.select("doc_id", "size", "source_size", "target",
                       sum((part(t) for t in range(1, REPEATS)), part(0)).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents takes of each."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
