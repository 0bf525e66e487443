"""Coverage graph: which ship observed which variable group in which period.

Edges are counted in one pass: each cleaned row is exploded into the
variable groups it carries and counted per (ship, period, group), so the
nine group counts share one scan and one shuffle. Sizes and weights are
scaled by the extremes of each type, which a small aggregate gives; the
tables they are taken from are stored first, so edges are counted once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwake.operators.observations import BUCKET
from shipwake.operators.sequence import with_rank
from shipwake.schema import NUMERIC_COLUMNS, VARIABLE_GROUPS, VARIABLE_ORDER
from shipwake.sinks.writers import materialized

# Node size ranges per node type: (smallest, largest).
NODE_SIZE_RANGE = {"decade": (25.0, 60.0), "variable": (25.0, 55.0), "ship": (15.0, 50.0)}
# Width of a graph edge: WIDTH_MIN + WIDTH_SPAN * count / largest count.
WIDTH_MIN, WIDTH_SPAN = 0.3, 3.7

MARKS = "_marks"
_NUMBERS = set(NUMERIC_COLUMNS)


def _filled(c: str) -> Column:
    col = F.col(c)
    return col.isNotNull() if c in _NUMBERS else (col.isNotNull() & (col != ""))


def group_marks(df: DataFrame) -> Column:
    """Whether a row carries each variable group, in group order."""
    if MARKS in df.columns:
        return F.col(MARKS)
    return F.array(*[reduce(lambda a, b: a | b, [_filled(c) for c in cols]) for _, cols in VARIABLE_GROUPS])


def marked(parsed: DataFrame) -> DataFrame:
    """What the graph needs of parsed rows: their keys, hour, day and group marks.

    Marks take a few bytes where the columns behind them take hundreds, so
    sorting rows to keep one per hour needs little memory.
    """
    return parsed.select("row_seq", "ship", "source_file", "eh", BUCKET, group_marks(parsed).alias(MARKS))


def group_names(df: DataFrame) -> Column:
    """Names of the variable groups a row carries, in group order."""
    marks = group_marks(df)
    return F.array_compact(F.array(*[F.when(F.get(marks, F.lit(i)), F.lit(name)) for i, (name, _) in enumerate(VARIABLE_GROUPS)]))


def edges(clean: DataFrame, period: str) -> DataFrame:
    """(ship, period, variable, count) over rows with datetime; period 'year' or 'decade'."""
    year = F.year("datetime")
    p = year if period == "year" else (year - F.pmod(year, F.lit(10))).cast("long")
    # outer form: a plain explode's inferred non-empty filter would evaluate the groups twice
    rows = clean.where(F.col("datetime").isNotNull()).select(
        "ship", p.alias(period), F.explode_outer(group_names(clean)).alias("variable")
    ).where(F.col("variable").isNotNull())
    return rows.groupBy("ship", period, "variable").agg(F.count(F.lit(1)).alias("count"))


def edge_cardinality(edges_year: DataFrame) -> DataFrame:
    return edges_year.agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.count_distinct("ship").alias("n_ships"),
        F.count_distinct("year").alias("n_years"),
        F.count_distinct("variable").alias("n_variables"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_count"),
    )


def edge_rollups(edges_decade: DataFrame) -> DataFrame:
    """Totals over the five groupings in one GROUPING SETS aggregate."""
    gid = F.grouping_id("decade", "variable", "ship")
    # grouping_id bits: decade 4, variable 2, ship 1; a bit is set when the column is rolled up
    name = (
        F.when(gid == 1, "decade_variable")
        .when(gid == 4, "variable_ship")
        .when(gid == 6, "ship")
        .when(gid == 3, "decade")
        .when(gid == 5, "variable")
    )
    sets = [["decade", "variable"], ["variable", "ship"], ["ship"], ["decade"], ["variable"]]
    agg = edges_decade.groupingSets(sets, "decade", "variable", "ship").agg(
        name.alias("grouping"), F.sum("count").cast("long").alias("total")
    )
    return agg.select("grouping", "decade", "variable", "ship", "total")


def node_sizes(edges_decade: DataFrame) -> DataFrame:
    """Decade, variable and ship nodes with totals scaled to a size range per type."""
    totals = edges_decade.select(
        F.explode(
            F.array(
                F.struct(F.lit("decade").alias("t"), F.col("decade").cast("string").alias("k")),
                F.struct(F.lit("variable").alias("t"), F.col("variable").alias("k")),
                F.struct(F.lit("ship").alias("t"), F.col("ship").alias("k")),
            )
        ).alias("n"),
        "count",
    ).groupBy(F.col("n.t").alias("node_type"), F.col("n.k").alias("key")).agg(
        F.sum("count").cast("long").alias("total")
    )
    node_id = (
        F.when(F.col("node_type") == "decade", F.concat(F.lit("y_"), "key"))
        .when(F.col("node_type") == "variable", F.concat(F.lit("v_"), "key"))
        .otherwise(F.concat(F.lit("s_"), "key"))
    )
    label = F.when(F.col("node_type") == "decade", F.concat("key", F.lit("s"))).otherwise(F.col("key"))
    totals = materialized(totals)
    extremes = totals.groupBy("node_type").agg(F.min("total").alias("_min"), F.max("total").alias("_max"))
    totals = totals.join(extremes, "node_type")
    tmin, tmax = F.col("_min"), F.col("_max")
    smin = _by_type({t: r[0] for t, r in NODE_SIZE_RANGE.items()})
    smax = _by_type({t: r[1] for t, r in NODE_SIZE_RANGE.items()})
    size = F.when(tmin == tmax, (smin + smax) / 2).otherwise(
        smin + (F.col("total") - tmin).cast("double") / (tmax - tmin) * (smax - smin)
    )
    return totals.select(
        node_id.alias("node_id"), label.alias("label"), "node_type", "total", size.alias("size"), "key"
    )


def _by_type(values: dict[str, float]) -> Column:
    expr = None
    for t, v in values.items():
        expr = F.when(F.col("node_type") == t, F.lit(v)) if expr is None else expr.when(F.col("node_type") == t, F.lit(v))
    return expr


def graph_edges(edges_decade: DataFrame) -> DataFrame:
    """Decade->variable and variable->ship edges with summed counts."""
    dv = edges_decade.groupBy("decade", "variable").agg(F.sum("count").cast("long").alias("count")).select(
        F.concat(F.lit("y_"), F.col("decade").cast("string")).alias("source"),
        F.concat(F.lit("v_"), "variable").alias("target"),
        F.lit("decade_variable").alias("edge_type"),
        "count",
    )
    vs = edges_decade.groupBy("variable", "ship").agg(F.sum("count").cast("long").alias("count")).select(
        F.concat(F.lit("v_"), "variable").alias("source"),
        F.concat(F.lit("s_"), "ship").alias("target"),
        F.lit("variable_ship").alias("edge_type"),
        "count",
    )
    return dv.unionByName(vs)


def edge_widths(graph: DataFrame) -> DataFrame:
    graph = materialized(graph)
    heaviest = graph.agg(F.max("count")).scalar()
    return graph.withColumn("width", WIDTH_MIN + WIDTH_SPAN * F.col("count").cast("double") / heaviest)


def edge_weights(graph: DataFrame) -> DataFrame:
    graph = materialized(graph)
    heaviest = graph.groupBy("edge_type").agg(F.max("count").alias("_max"))
    r = F.col("count").cast("double") / F.col("_max")
    return graph.join(heaviest, "edge_type").select(
        "source", "target", "edge_type", "count",
        (0.5 + 4 * r).alias("weight_a"), (0.3 + 3 * r).alias("weight_b"),
    )


def layout_rank(nodes: DataFrame) -> DataFrame:
    """Evenly spaced position of each node within its type, in the type's sort order."""
    var_ord = F.array_position(F.array(*[F.lit(v) for v in VARIABLE_ORDER]), F.col("key"))
    order = (
        F.when(F.col("node_type") == "decade", F.col("key").cast("long"))
        .when(F.col("node_type") == "variable", var_ord)
    )
    ranked = with_rank(nodes, "node_type", [order, F.col("key")])
    pos = F.when(F.col("_size") == 1, F.lit(0.5)).otherwise(F.col("_rank").cast("double") / (F.col("_size") - 1))
    return ranked.select("node_id", "node_type", pos.alias("pos")).withColumn(
        "pinned", -1000 + 2000 * F.col("pos")
    )
