"""Mix sources to target weights along a training curriculum.

Each source follows a weight schedule over training time.  The integral of the
schedule is the source's weight in the whole mix; its running integral, scaled
to the words the source gives, is the demand for its words up to any moment.
Inverting that demand at a document's place in its source's stream gives the
moment at which the document is trained on, and a range sort by that moment
gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.common import SEPARATOR_RUN, cells_for, running_offsets, stored, word_count


@dataclass(frozen=True)
class Schedule:
    """A weight that runs in straight lines through ``(time, weight)`` points;
    the first time is 0 and the last is 1."""

    points: tuple[tuple[float, float], ...]

    @property
    def weight(self) -> float:
        """Integral of the schedule over the whole training."""
        return sum((v + w) / 2 * (u - t) for (t, v), (u, w) in zip(self.points, self.points[1:]))

    def moment(self, share: Column) -> Column:
        """The time at which ``share`` (0 to 1) of the source's words are used."""
        demand = share * self.weight
        moments, used = [], 0.0
        for (t, v), (u, w) in zip(self.points, self.points[1:]):
            # Solve v*x + slope*x*x/2 = rest for the time x since t.
            rest, slope = F.greatest(demand - used, F.lit(0.0)), (w - v) / (u - t)
            root = F.sqrt(F.greatest(v * v + 2 * slope * rest, F.lit(0.0)))
            x = F.when(rest > 0, 2 * rest / (v + root)).otherwise(F.lit(0.0))
            used += (v + w) / 2 * (u - t)
            moments.append((used, F.least(t + x, F.lit(float(u)))))
        return reduce(lambda later, m: F.when(demand < m[0], m[1]).otherwise(later),
                      reversed(moments[:-1]), moments[-1][1])


# Weights 3, 1 and 2: a source that fades out, one that stays, one that grows.
FADING = Schedule(((0.0, 4.0), (0.5, 3.0), (1.0, 2.0)))
STEADY = Schedule(((0.0, 1.0), (1.0, 1.0)))
RISING = Schedule(((0.0, 1.0), (0.5, 2.0), (1.0, 3.0)))


def source_targets(docs: DataFrame, schedules: Sequence[Schedule], budget: float, most: float) -> DataFrame:
    """One row per source: its size, target and schedule number.

    Sources take the schedules in turn, by code point with null last.  Together
    they share ``budget`` times all sizes by weight; no target exceeds ``most``
    times its source's size, and what lies above is shared among the others by
    weight.  That is one water level: in order of ``limit / weight``, a source is
    full if its ratio is below the level that the sources from it on would have.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(s.weight)) for s in schedules])
    sources = (docs.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
                   .withColumn("schedule", (F.row_number().over(in_order) - 1) % len(schedules))
                   .withColumn("weight", F.element_at(weights, F.col("schedule") + 1))
                   .withColumn("limit", most * F.col("source_size")))
    all_of = Window.partitionBy()
    fill = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    before, onward = (fill.rowsBetween(Window.unboundedPreceding, -1),
                      fill.rowsBetween(0, Window.unboundedFollowing))
    whole = F.sum("source_size").over(all_of) * budget
    level = (whole - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    full = F.col("limit") <= F.col("weight") * F.col("level")
    rest = F.sum(F.when(~F.col("full"), F.col("weight"))).over(all_of)
    given = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(all_of), F.lit(0.0))
    return (sources.withColumn("level", level).withColumn("whole", whole).withColumn("full", full)
                   .withColumn("target", F.when(F.col("full"), F.col("limit"))
                                          .otherwise((F.col("whole") - given) * F.col("weight") / rest))
                   .select("source_key", "source_size", "schedule", F.col("target").cast("double").alias("target")))


def plan_mix(docs: DataFrame, size: Column, source: str = "source", doc_id: str = "doc_id",
             schedules: Sequence[Schedule] = (FADING, STEADY, RISING),
             budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """Decide what the mix takes of every document, and when.

    Returns one row per document: ``doc`` (all its columns), ``size``,
    ``source_size`` and ``target`` of its source, ``taken`` (words the mix takes,
    repeats counted) and ``uses`` (array of ``position`` from 0 to 1 and
    ``words``), plus ``order_key``.  A source is read in a hashed, repeatable
    order, over again once it is used up; the document in which its target ends
    is used up to that word, so every source meets its target to the word.
    Documents without words are never taken.  Null sources form one source.
    """
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(source).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("source_key"),
        size.cast("long").alias("size"),
        F.xxhash64(F.col(doc_id), F.col(doc_id).isNull(), size).alias("order_key"))
    targets = source_targets(sized, schedules, budget, most)
    cells = cells_for(docs.count())
    placed = running_offsets(
        sized.withColumn("cell", F.pmod(F.shiftrightunsigned("order_key", 20), F.lit(cells))),
        ["source_key"], "cell", [F.col("order_key"), F.col("size")], F.col("size"), "start")
    want = F.round("target").cast("long")
    rounds = F.floor(want / F.greatest("source_size", F.lit(1))).cast("long")
    last = F.least(F.greatest(want - rounds * F.col("source_size") - F.col("start"), F.lit(0)), F.col("size"))
    turns = F.transform(F.sequence(F.lit(0), F.lit(int(most))), lambda i: F.struct(
        ((i * F.col("source_size") + F.col("start")) / want).alias("share"),
        F.when(i < F.col("rounds"), F.col("size")).when(i == F.col("rounds"), F.col("last"))
         .otherwise(F.lit(0)).alias("words")))

    def position(share: Column) -> Column:
        return reduce(lambda other, n: F.when(F.col("schedule") == n, schedules[n].moment(share)).otherwise(other),
                      range(1, len(schedules)), schedules[0].moment(share))

    return (placed.join(targets, "source_key")
                  .withColumn("rounds", rounds).withColumn("last", last)
                  .withColumn("uses", F.filter(turns, lambda u: u["words"] > 0))
                  .withColumn("uses", F.transform("uses", lambda u: F.struct(
                      position(u["share"]).alias("position"), u["words"].alias("words"))))
                  .select("doc", "size", "source_size", "target",
                          (F.col("rounds") * F.col("size") + F.col("last")).alias("taken"), "uses", "order_key"))


def by_position(planned: DataFrame) -> DataFrame:
    """Range-sort planned documents by their first use; unused ones come last."""
    first = F.coalesce(F.get(F.col("uses.position"), F.lit(0)), F.lit(2.0))
    keys = ["first_use", "order_key"]
    rows = planned.withColumn("first_use", first)
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def in_training_order(planned: DataFrame, text: str = "text") -> DataFrame:
    """The mixed corpus: one row for each use of a document, in training order,
    with the columns of the documents.  A partly used text ends after its last
    used word."""
    uses = planned.select("doc", "size", "order_key", F.explode("uses").alias("use"))
    pieces = F.regexp_extract_all(F.col(f"doc.{text}"), F.lit(rf"{SEPARATOR_RUN[:-1]}*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("use.words").cast("int")), "")
    body = F.when(F.col("use.words") < F.col("size"), cut).otherwise(F.col(f"doc.{text}"))
    keys = [F.col("use.position"), F.col("order_key")]
    return (uses.withColumn("doc", F.col("doc").withField(text, body))
                .repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc.*"))


def mixed_corpus(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents mixed by their word counts, in training order.

    The plan is made on ids, sources and sizes alone; whole documents move once to meet
    their uses and once into order.  Equal rows share what the plan gives to any of them.
    """
    whole = [F.col(f"`{c}`") for c in docs.columns]
    same = ["same_1", "same_2"]
    hashes = [F.xxhash64(*whole).alias("same_1"), F.xxhash64(F.lit(1), *whole).alias("same_2")]
    brief = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), *hashes,
                               word_count(F.col(text)).alias("words")), "document-sizes")
    uses = (plan_mix(brief, F.col("words"), **options).filter(F.size("uses") > 0)
            .groupBy(*[F.col(f"doc.{c}").alias(c) for c in same])
            .agg(F.first("size").alias("size"), F.first("order_key").alias("order_key"),
                 F.flatten(F.collect_list("uses")).alias("uses")))
    one = F.row_number().over(Window.partitionBy(*same).orderBy(*same))
    rows = docs.select(*hashes, F.struct(*whole).alias("doc")).withColumn("one", one).filter("one = 1")
    return in_training_order(rows.join(uses, same), text)
