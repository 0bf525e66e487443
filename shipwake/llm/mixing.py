"""Training order that mixes sources by weights which change over time.

Each source has a weight at the start and at the end of training, linear in
between. Its integral over training gives the source's share of all words,
and its running integral the demand for the source's words up to any moment.
The documents of a source stand on a line in a random but fixed order, again
and again; a document is due when the demand reaches its place on the line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwake.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Curriculum:
    """(start, end) weights, dealt to the sources in code-point order again and again, null last.

    Words that all sources together take are the words there are. A source
    takes at most `most_repeats` times its own words; what it can't take is
    shared among the others by weight.
    """

    weights: tuple[tuple[float, float], ...] = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
    most_repeats: int = 3
    cell: int = 1000  # documents ordered together


def source_targets(sizes: DataFrame, plan: Curriculum) -> DataFrame:
    """Target words per source from (source, source_size): one row for each source, so the table is small."""
    pairs = F.array(*(F.struct(F.lit(float(a)).alias("start"), F.lit(float(b)).alias("end")) for a, b in plan.weights))
    numbered = sizes.withColumn("i", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = numbered.withColumn("w", F.element_at(pairs, F.pmod("i", F.lit(len(plan.weights))).cast("int") + 1))
    weighed = weighed.select("i", "source", "source_size", "w.start", "w.end", ((F.col("w.start") + F.col("w.end")) / 2).alias("weight"))
    # sources that reach their limit first come first; the level is what a weight of 1 gets if all before are at theirs,
    # and the first source that stays within its limit has the right one
    limit = F.col("source_size") * plan.most_repeats
    by_limit = Window.orderBy(limit / F.col("weight"), "i")
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(rest)
    free = weighed.withColumn("level", level).withColumn("place", F.row_number().over(by_limit))
    mark = F.xxhash64("text")
    place = F.when(F.col("level") * F.col("weight") <= limit, F.col("place"))
    level = F.min_by("level", place).over(Window.partitionBy())
    target = F.least(limit.cast("double"), F.coalesce(level * F.col("weight"), limit.cast("double")))
    return free.select("source", "source_size", "start", "end", target.alias("target"))


def moment(demand: Column) -> Column:
    """When, from 0 to 1, a source's demand reaches a part of its target: the running integral inverted."""
    start, slope = F.col("start"), F.col("end") - F.col("start")
    need = demand * (F.col("start") + F.col("end")) / 2
    # the root of start * t + slope * t**2 / 2 = need, in the form that also holds for a slope of 0
    return F.least(F.lit(1.0), 2 * need / (start + F.sqrt(F.greatest(start * start + 2 * slope * need, F.lit(0.0)))))


def mixing_plan(docs: DataFrame, plan: Curriculum = Curriculum()) -> DataFrame:
    """What the mix takes of each document, ordered by when it is first due.

    Returns doc_id, source, size (words; 0 for a null text), source_size,
    target (of its source), taken (words, repeats counted) and position (0 to
    1, null if nothing is taken). A source's last round ends inside one
    document, of which only the first words are taken. Reruns agree, also
    where rows lack a doc_id or share it, as their texts then order them.
    """
    return _due(docs, plan).drop("mark")


def _due(docs: DataFrame, plan: Curriculum) -> DataFrame:
    """The mixing plan, with a `mark` that tells rows of the same doc_id apart by their text."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    mark = F.xxhash64("text")
    place = F.when(F.col("doc_id").isNull(), mark).otherwise(F.xxhash64("doc_id"))
    rows = stored(docs.select("doc_id", "source", size.alias("size"), place.alias("place"), mark.alias("mark")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = stored(source_targets(sources.drop("n"), plan).withColumnRenamed("source", "of"), "targets")
    cells = rows.count() // plan.cell + 1
    # order within cells of a source, then add what earlier cells hold
    rows = rows.withColumn("cell", F.pmod("place", F.lit(cells)))
    totals = rows.groupBy("source", "cell").agg(F.sum("size").alias("n"))
    earlier = totals.select(
        F.col("source").alias("of_source"), F.col("cell").alias("of_cell"), (F.sum("n").over(Window.partitionBy("source").orderBy("cell")) - F.col("n")).alias("earlier")
    )
    within = F.sum("size").over(Window.partitionBy("source", "cell").orderBy("place", "doc_id", "mark").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rows = rows.withColumn("within", within)
    rows = rows.join(earlier, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("cell") == F.col("of_cell")))
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("offset", F.col("earlier") + F.col("within"))
    words = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    last = F.greatest(F.lit(0), F.least(F.col("size"), words - rounds * F.col("source_size") - F.col("offset")))
    rows = rows.withColumn("taken", (rounds * F.col("size") + last).cast("long"))
    rows = rows.withColumn("position", F.when(F.col("taken") > 0, moment(F.col("offset") / F.col("target"))))
    out = rows.select("doc_id", "source", "size", "source_size", "target", "taken", "position", "start", "end", "offset", "mark")
    # documents that are never due follow at the end, spread by their place
    return out.orderBy(F.coalesce("position", 1 + F.abs(F.xxhash64("doc_id")) / F.lit(2.0**63)), "doc_id", "mark")


def in_training_order(docs: DataFrame, plan: Curriculum = Curriculum()) -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it (to the nearest whole), in the order they are due.

    Documents without words are left out, as the mix takes nothing of them.
    """
    due = _due(docs, plan).dropDuplicates(["doc_id", "mark"])
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    due = due.filter(F.col("size") > 0).withColumn("times", times).filter("times > 0")
    due = due.select("doc_id", "mark", "start", "end", "offset", "source_size", "target", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("round"))
    due = due.select(F.col("doc_id").alias("due_id"), F.col("mark").alias("due_mark"), moment(F.least(F.lit(1.0), (F.col("offset") + F.col("round") * F.col("source_size")) / F.col("target"))).alias("due_at"))
    own = [f"own{i}" for i in range(len(docs.columns))]
    rows = docs.withColumn("a mark", F.xxhash64("text")).toDF(*own, "mark")
    doc_id = F.col(own[docs.columns.index("doc_id")])
    rows = rows.join(due, doc_id.eqNullSafe(F.col("due_id")) & (F.col("mark") == F.col("due_mark")))
    return rows.orderBy("due_at", doc_id, "mark").select(*own).toDF(*docs.columns)
