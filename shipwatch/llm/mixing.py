"""Mixing sources to target weights along a training curriculum.

Every source has a weight that changes over training: a piecewise-linear
schedule over progress 0 to 1.  The integral of the schedule is the source's
weight in the whole mix; its running integral says how much of the source has
been used at any moment.  A document's place in its source's word stream is
looked up in the inverse of that curve, which gives its training position, and
the mix is sorted by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
Schedule = Sequence[tuple[float, float]]
# (progress, weight) knots with mean weights 3, 1 and 2: the first source type fades out, the others come in.
FADING_SCHEDULES: tuple[Schedule, ...] = (((0, 4), (1, 2)), ((0, 0.5), (1, 1.5)), ((0, 1.5), (1, 2.5)))


def _segments(schedule: Schedule) -> list[tuple[float, float, float, float, float]]:
    """Start, length, first and last weight of each piece, and the integral before it."""
    out, total = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        out.append((t0, t1 - t0, w0, w1, total))
        total += (t1 - t0) * (w0 + w1) / 2
    return [*out, (1.0, 0.0, 0.0, 0.0, total)]


def schedule_weight(schedule: Schedule) -> float:
    """The integral of a schedule over the whole training."""
    return _segments(schedule)[-1][4]


def progress_at(share: Column, schedule: Schedule) -> Column:
    """Training progress at which ``share`` (0 to 1) of a source's words has been used."""
    *pieces, (_, _, _, _, total) = _segments(schedule)
    area, out = share * total, None
    for start, length, w0, w1, before in pieces:
        rest = F.greatest(area - before, F.lit(0.0))
        slope = (w1 - w0) / length
        root = F.sqrt(F.greatest(w0 * w0 + 2 * slope * rest, F.lit(0.0)))
        here = start + F.least(F.coalesce(F.try_divide(2 * rest, w0 + root), F.lit(0.0)), F.lit(length))
        out = here if out is None else F.when(area > before, here).otherwise(out)
    return out.cast("double")


def source_targets(sources: DataFrame, schedules: Sequence[Schedule], total_share: float, max_repeats: float) -> DataFrame:
    """Target words of every source: columns source, source_size, turn and target.

    The sources (one row each) take the schedules in turn, by code point,
    null last.  Together they get ``total_share`` of all words, in proportion
    to their weights; no target exceeds ``max_repeats`` times its source, and
    what that cuts off is shared among the others in the same way.
    """
    weights = F.array(*(F.lit(schedule_weight(s)) for s in schedules))
    ranked = (sources.withColumn("turn", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
                                 % len(schedules))
              .withColumn("weight", F.element_at(weights, F.col("turn") + 1))
              .withColumn("cap", F.col("source_size") * float(max_repeats)))
    everything = Window.partitionBy()
    # Raising the level of words per unit of weight fills the sources up in this order.
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, 0)
    words = F.sum("source_size").over(everything) * total_share
    full = F.sum("cap").over(filled) + F.col("cap") / F.col("weight") * (
        F.sum("weight").over(everything) - F.sum("weight").over(filled)) <= words
    level = (ranked.withColumn("words", words).withColumn("full", full))
    rest = F.max("words").over(everything) - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(
        F.least("cap", F.coalesce(F.try_divide(F.col("weight") * rest, open_weight), F.lit(0.0))))
    return level.withColumn("target", target.cast("double")).select("source", "source_size", "turn", "target")


def plan_mix(documents: DataFrame, schedules: Sequence[Schedule] = FADING_SCHEDULES, total_share: float = 1.5,
             max_repeats: float = 2.0, rows_per_step: int = 20_000) -> DataFrame:
    """How many words of each document the mix takes, and where in training.

    ``documents`` has doc_id, source and text; other columns are ignored.
    Returns for every row doc_id, size (words; 0 for a null text),
    source_size, target, taken and positions (training progress of each pass
    over the document, the last of which may take only its first words).
    Within a source, documents follow each other in hashed order, so reruns
    agree; the taken words of a source add up to its target, rounded down.
    Running sums are made in hashed steps of about ``rows_per_step`` rows, so
    a large source is spread over many tasks.
    """
    checkpoint_root(documents.sparkSession)
    sized = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                             .cast("long").alias("size")).withColumn("place", F.xxhash64("doc_id")).checkpoint()
    stats = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    largest = stats.agg(F.max("rows")).first()[0] or 0
    steps = 1 << max(0, -(-largest // rows_per_step) - 1).bit_length()
    targets = source_targets(stats.drop("rows"), schedules, total_share, max_repeats)
    targets = targets.withColumnRenamed("source", "of_source").checkpoint()
    sized = sized.withColumn("step", F.floor((F.col("place") / 2.0**64 + 0.5) * steps))
    before = (sized.groupBy("source", "step").agg(F.sum("size").alias("step_size"))
              .withColumn("before", F.sum("step_size").over(Window.partitionBy("source").orderBy("step")) - F.col("step_size"))
              .join(targets, F.col("source").eqNullSafe(F.col("of_source")))
              .select(F.col("source").alias("of_source"), F.col("step").alias("of_step"), "before", "source_size",
                      "turn", "target"))
    within = (Window.partitionBy("source", "step").orderBy("place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(before, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("step") == F.col("of_step")))
              .withColumn("at", F.col("before") + F.col("inner")))
    goal = F.floor("target")
    passes = F.coalesce(F.floor(F.try_divide(goal, F.col("source_size"))), F.lit(0))
    part = F.greatest(F.lit(0), F.least("size", goal - passes * F.col("source_size") - F.col("at")))
    copies = F.when(F.col("size") > 0, passes + (part > 0).cast("long")).otherwise(0)

    def position(number: Column) -> Column:
        share = (number * F.col("source_size") + F.col("at")) / F.col("target")
        out = progress_at(share, schedules[0])
        for turn, schedule in enumerate(schedules[1:], 1):
            out = F.when(F.col("turn") == turn, progress_at(share, schedule)).otherwise(out)
        return out

    positions = F.when(copies > 0, F.transform(F.sequence(F.lit(0).cast("long"), copies - 1), position)).otherwise(
        F.array().cast("array<double>"))
    return placed.select("doc_id", "size", "source_size", "target", (passes * F.col("size") + part).alias("taken"),
                         positions.alias("positions"))


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``documents`` in training order, repeated or left out as planned.

    All columns are kept.  Documents stay whole: where the last pass over a
    source ends inside one, it is taken if most of it belongs to the pass.
    Only a document with over a twentieth of its source's target is cut to its
    first words there.  Rows count by doc_id, source and text, so equal rows
    and rows without a doc_id each get a plan of their own.
    """
    rows = documents.select(F.struct(*documents.columns).alias("document"),  # one column, so no name can clash
                            F.xxhash64("doc_id", "source", "text").alias("mix_id"))
    plan = plan_mix(rows.select(F.col("mix_id").alias("doc_id"), "document.source", "document.text"), **options).where("taken > 0")
    plan = plan.select(F.col("doc_id").alias("mix_id"), F.struct("size", "taken", "positions", "target").alias("plan"))
    text, size = F.col("document.text"), F.col("plan.size")
    left = F.col("plan.taken") - F.col("pass") * size
    large = size > F.col("plan.target") / 20
    first_words = F.array_join(F.slice(F.regexp_extract_all(
        text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)), 1, F.greatest(left, F.lit(1)).cast("int")), "")
    # Equal rows are interchangeable, so one of them serves all their plans.
    return (rows.groupBy("mix_id").agg(F.first("document").alias("document")).join(plan, "mix_id")
            .select("document", "mix_id", "plan", F.posexplode("plan.positions").alias("pass", "position"))
            .where(large | (2 * left >= size))
            .withColumn("document", F.col("document").withField("text", F.when(large & (left < size), first_words).otherwise(text)))
            .orderBy("position", "mix_id").select("document.*"))
