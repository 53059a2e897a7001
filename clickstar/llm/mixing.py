"""Mixing sources to target weights along a time-varying curriculum, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.llm.storage import stored
from clickstar.sources.tables import read_table

#: Weights dealt to the sources in code point order, again and again.
WEIGHTS = (5.0, 2.0, 1.0)
#: Schedules dealt in the same order: a source's relative weight at equally spaced times of the
#: training run, linear in between. Heavy sources lead, light ones follow.
SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
#: Pieces of a source that are summed side by side.
SLICES = 256


def word_count(text: Column) -> Column:
    """Number of words between white space (space, tab to carriage return); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, budget: float, repeats: float, weights=WEIGHTS, schedules=SCHEDULES) -> DataFrame:
    """Target words of each source: ``source, source_size`` gains ``target`` and ``schedule``.

    The sources share ``budget`` times all words by weight. None gets more than ``repeats`` times
    its own words; what is above goes to the others by weight until none is above. That level is
    found in one pass over the sources ordered by how soon they fill up.
    """
    dealt = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    cap = F.col("source_size") * F.lit(repeats)
    filling = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    level = (
        F.sum("source_size").over(every) * F.lit(budget)
        - F.coalesce(F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    open_level = F.when(cap / F.col("weight") > F.col("level"), F.col("level"))
    return (
        sizes.withColumn("nth", dealt)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("nth")))
        .withColumn("level", level)
        .withColumn("level", F.max(open_level).over(every))
        .select(
            "source",
            "source_size",
            F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)).alias("target"),
            F.get(F.array(*(F.array(*map(F.lit, s)) for s in schedules)), F.pmod("nth", F.lit(len(schedules)))).alias("schedule"),
        )
    )


def integrated(schedule: Column) -> Column:
    """The linear pieces of a weight schedule over [0, 1], each with the share of demand before and
    after it: array of (begin, width, weight, slope, before, after)."""
    pieces = F.size(schedule) - 1
    width = F.lit(1.0) / pieces
    steps = F.sequence(F.lit(0), pieces - 1)
    area = lambda i: (F.get(schedule, i) + F.get(schedule, i + 1)) / 2 * width
    upto = lambda i: F.aggregate(F.filter(steps, lambda j: j < i), F.lit(0.0), lambda total, j: total + area(j))
    return F.transform(
        steps,
        lambda i: F.struct(
            (i * width).alias("begin"),
            width.alias("width"),
            (F.get(schedule, i) / upto(pieces)).alias("weight"),
            ((F.get(schedule, i + 1) - F.get(schedule, i)) / width / upto(pieces)).alias("slope"),
            (upto(i) / upto(pieces)).alias("before"),
            (upto(i + 1) / upto(pieces)).alias("after"),
        ),
    )


def position_of(demand: Column, pieces: Column) -> Column:
    """The time in [0, 1] at which a source's cumulative demand reaches the share ``demand``."""
    piece = F.coalesce(F.get(F.filter(pieces, lambda p: p["after"] >= demand), F.lit(0)), F.element_at(pieces, -1))
    rest = F.greatest(demand - piece["before"], F.lit(0.0))
    root = F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * piece["slope"] * rest, F.lit(0.0)))
    return F.when(rest > 0, piece["begin"] + F.least(piece["width"], 2 * rest / (piece["weight"] + root))).otherwise(piece["begin"])


def scheduled(sized: DataFrame, budget: float = 1.5, repeats: int = 2, slices: int = SLICES) -> DataFrame:
    """Deal training positions to documents: adds ``source_size, target, taken, passes``.

    ``sized`` needs ``doc_id, source, size`` (words) and keeps its other columns. A source's
    documents stand in a fixed shuffled order, repeated up to ``repeats`` times, and are taken until
    its target is met; the last one only up to there. ``passes`` lists (position, taken) for each
    time that a document is taken; documents without words are taken once. A large source is summed
    in slices, so no task holds it whole. Null is a source of its own.
    """
    dealt = sized.withColumn("slice", F.pmod(F.xxhash64(F.lit("slice"), "doc_id"), F.lit(slices)))
    sums = dealt.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), budget, repeats)
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("of_source"), F.col("slice").alias("of_slice"),
        F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"),
    ).join(
        targets.select(F.col("source").alias("by_source"), "source_size", "target", integrated(F.col("schedule")).alias("pieces")),
        F.col("of_source").eqNullSafe(F.col("by_source")),
    ).drop("by_source")
    shuffled = Window.partitionBy("source", "slice").orderBy(F.xxhash64(F.lit("order"), "doc_id"), "doc_id", "size")
    running = F.sum("size").over(shuffled.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")

    def taken_in(nth: Column) -> Column:
        begins = F.col("start") + F.col("running") + nth * F.col("source_size")
        left = F.round("target").cast("long") - begins
        taken = F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("long")
        share = F.coalesce(F.try_divide(begins.cast("double"), F.col("target")), F.lit(0.0))
        return F.struct(position_of(share, F.col("pieces")).alias("position"), taken.alias("taken"))

    passes = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), taken_in),
        lambda p, i: (p["taken"] > 0) | ((F.col("size") == 0) & (i == 0)),
    )
    return (
        dealt.withColumn("running", running)
        .join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
        .withColumn("passes", passes)
        .withColumn("taken", F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["taken"]))
        .drop("slice", "running", "of_source", "of_slice", "start", "pieces")
    )


def curriculum(docs: DataFrame, budget: float = 1.5, repeats: int = 2) -> DataFrame:
    """``docs`` (``doc_id, text, source`` and any other columns) in training order.

    Each document stands as often as the mix takes it, whole, at its training positions; the
    columns stay as they are.
    """
    packed = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    mixed = scheduled(packed, budget, repeats).select("document", F.explode("passes").alias("pass"))
    return mixed.orderBy("pass.position").select("document.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each of all ``documents``, in the order of first use; unused ones last."""
    docs = read_table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "words")
    first = F.get(F.col("passes"), F.lit(0))["position"]
    return (
        scheduled(sized)
        .select("doc_id", "size", "source_size", "target", "taken", first.alias("first_position"))
        .orderBy(F.col("first_position").asc_nulls_last(), F.xxhash64("doc_id"))
    )
