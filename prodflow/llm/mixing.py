"""Mixing sources to target sizes by entropy balancing.

Among all document rates that give every source its target size, entropy
balancing takes those that stay closest (in relative entropy, weighted by size)
to taking each document once.  The optimum is an exponential tilt: a document of
source ``s`` has the rate ``exp(lambda_s)``, where ``lambda`` maximises the concave
dual ``sum(target * lambda - size * exp(lambda))``.  Newton steps solve it for all
sources at once, one row per source.

Rates become whole copies: every document of a source is taken ``floor(rate)``
times, and documents in a fixed pseudo-random order once more until the target
is reached.  The order makes the choice independent of size and content, and the
same for every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodflow.llm.storage import written

NEWTON_STEPS = 60   # a step gains at least 1 in lambda, or doubles the exact digits near the solution
DRAWS = 1 << 44
FILL_ROUNDS = 4     # each later round fills the gap that the last one left with smaller documents


def capped_targets(sources: DataFrame, max_copies: int) -> DataFrame:
    """Adds ``target`` to ``sources (source, source_size, weight)``.

    Targets share the total size by weight.  One that exceeds ``max_copies`` times
    its source's size stops there, and the excess goes to the others by weight
    until none is above.  Sources are visited from the most to the least
    constrained, which reaches that state in one pass over one row per source.
    """
    cap = F.col("source_size") * float(max_copies)
    order = Window.orderBy(cap / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    total = Window.partitionBy()
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = sources.withColumn("level", (F.sum("source_size").over(total) - before) / left)
    open_level = F.when(F.col("level") * F.col("weight") < cap, F.col("level"))
    return level.withColumn("target", F.coalesce(F.least(cap, F.max(open_level).over(total) * F.col("weight")), cap)).drop("level")


def tilt(size: Column, target: Column) -> Column:
    """The dual variable of a source, by Newton's method."""
    step = lambda at, _: at + target / (size * F.exp(at)) - 1
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)


def draw_of(*columns: str) -> Column:
    """A pseudo-random whole number below ``DRAWS`` that depends on the given columns only."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 20)


def plan(docs: DataFrame, targets: DataFrame, max_copies: int = 3) -> DataFrame:
    """How each source of ``docs (source, size, draw)`` is taken, for ``applied``: one row per source.

    ``targets (source, source_size, target)`` has one row per source, null among
    them.  ``draw`` (see ``draw_of``) is fixed for a document and orders the documents
    of its source.  ``docs`` is read several times; hand in a written
    table.  Documents of size 0 are taken ``floor(rate)`` times.  A source without a
    target, or with target 0, is not taken.
    """
    rate = F.when((F.col("source_size") > 0) & (F.col("target") > 0), F.exp(tilt(F.col("source_size"), F.col("target")))).otherwise(0.0)
    plan = (targets.withColumn("rate", F.least(rate, F.lit(float(max_copies))))
            .withColumn("base", F.floor(F.col("rate") + 1e-9).cast("int"))
            .withColumn("gap", F.when(F.col("base") < max_copies, F.col("target") - F.col("base") * F.col("source_size")).otherwise(0.0))
            .withColumn("fills", F.array().cast("array<struct<draw:bigint,most:double>>")))
    plan = written(plan.select("source", "source_size", "target", "rate", "base", "gap", "fills"), "mix-plan")
    for _ in range(FILL_ROUNDS):
        plan = written(_filled(docs, plan), "mix-plan")
    return plan.select(F.col("source").alias("of"), "source_size", "target", "rate", "base", "fills")


def applied(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target``, ``rate`` (double) and ``copies`` (int) to ``docs (source, size, draw, ...)``."""
    rows = docs.join(plan, F.col("source").eqNullSafe(F.col("of")), "left")
    return (rows.withColumn("copies", F.coalesce(F.col("base") + _chosen().cast("int"), F.lit(0)))
            .drop("of", "base", "fills"))


def _chosen() -> Column:
    """Whether an earlier round took a document once more."""
    return F.exists("fills", lambda f: (F.col("draw") <= f["draw"]) & (F.col("size") <= f["most"]))


def _filled(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The plan after one more round: documents no larger than the gap, in draw order, until it is full.

    The place where a source is full is found in two steps, so that no task sees
    more than about the square root of a source's documents in order: sums over
    slices of the draw, then the documents of the one slice where the gap ends.
    """
    of = plan.select(F.col("source").alias("of"), "gap", "fills").where("gap >= 1")
    free = (docs.join(of, F.col("source").eqNullSafe(F.col("of"))).where((F.col("size") > 0) & (F.col("size") <= F.col("gap")) & ~_chosen())
            .select("of", "gap", "draw", "size"))
    slices = free.groupBy("of").agg(F.ceil(F.sqrt(F.count("*"))).alias("slices")).withColumnRenamed("of", "o")
    free = free.join(slices, F.col("of").eqNullSafe(F.col("o"))).withColumn("slice", F.floor(F.col("draw") / DRAWS * F.col("slices"))).drop("o")
    sums = free.groupBy("of", "slice").agg(F.sum("size").alias("total"), F.first("gap").alias("gap"))
    upto = F.sum("total").over(Window.partitionBy("of").orderBy("slice"))
    # The slice where the gap ends, or the last one if all documents fit.
    ends = (sums.withColumn("upto", upto).withColumn("last", F.max("slice").over(Window.partitionBy("of")))
            .where((F.col("upto") > F.col("gap")) & (F.col("upto") - F.col("total") <= F.col("gap"))
                   | (F.col("upto") <= F.col("gap")) & (F.col("slice") == F.col("last")))
            .select(F.col("of").alias("o"), F.col("slice").alias("s"), (F.col("upto") - F.col("total")).alias("taken")))
    inside = free.join(ends, F.col("of").eqNullSafe(F.col("o")) & (F.col("slice") == F.col("s")))
    inside = inside.withColumn("upto", F.col("taken") + F.sum("size").over(Window.partitionBy("of").orderBy("draw")))
    full = inside.groupBy("of").agg(
        F.max(F.when(F.col("upto") <= F.col("gap"), F.struct("draw", "upto"))).alias("at"),
        F.struct((F.min("draw") - 1).alias("draw"), F.max("taken").alias("upto")).alias("start"))
    full = full.select(F.col("of").alias("o"), F.coalesce("at", "start").alias("at"))
    rows = plan.join(full, F.col("source").eqNullSafe(F.col("o")), "left")
    fill = F.struct(F.col("at.draw").alias("draw"), F.col("gap").alias("most"))
    return rows.select("source", "source_size", "target", "rate", "base",
                       (F.col("gap") - F.coalesce("at.upto", F.lit(0))).alias("gap"),
                       F.when(F.col("at").isNull(), F.col("fills")).otherwise(F.concat("fills", F.array(fill))).alias("fills"))
