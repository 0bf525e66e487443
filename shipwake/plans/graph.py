"""Coverage graph jobs: edges per year and decade, roll-ups, nodes, weights, layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwake.operators import graph
from shipwake.operators import observations as obs
from shipwake.operators.studies import TASKS_PER_SPLIT
from shipwake.plans.observations import raw_observations
from shipwake.sinks.writers import write_parquet

# Up to so many, Spark writes rows dealt to tasks straight to disk; for more, it gathers a split's rows in memory.
MOST_TASKS = 200


def _marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept observations, each with marks for the variable groups it carries."""
    raw = raw_observations(spark, data_dir)
    tasks = min(MOST_TASKS, TASKS_PER_SPLIT * max(1, raw.rdd.getNumPartitions()))
    first = obs.keep_first_dealt(graph.marked(obs.parse_observations(raw)), tasks)
    # edges need no more of the time than its day
    return first.withColumn("datetime", F.date_from_unix_date(F.col(obs.BUCKET).cast("int")))


def row_variable_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _marked(spark, data_dir)
    return c.select("row_seq", graph.group_names(c).alias("groups"))


def edges_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edges(_marked(spark, data_dir), "year")


def edges_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edges(_marked(spark, data_dir), "decade")


def edge_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edge_cardinality(edges_year(spark, data_dir))


def edge_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edge_rollups(edges_decade(spark, data_dir))


def node_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.node_sizes(edges_decade(spark, data_dir)).drop("key")


def edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edge_weights(graph.graph_edges(edges_decade(spark, data_dir)))


def layout_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.layout_rank(graph.node_sizes(edges_decade(spark, data_dir)))


def build_coverage_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted decade->variable and variable->ship edges."""
    return graph.edge_widths(graph.graph_edges(edges_decade(spark, data_dir)))


def run_build_coverage_graph(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the decade edges once, then the graph edges and node tables from them."""
    out = out_dir.rstrip("/")
    write_parquet(edges_decade(spark, data_dir), f"{out}/edges_decade")
    ed = spark.read.parquet(f"{out}/edges_decade")
    write_parquet(graph.edge_widths(graph.graph_edges(ed)), f"{out}/graph_edges")
    nodes = graph.node_sizes(ed)
    write_parquet(nodes.join(graph.layout_rank(nodes).drop("node_type"), "node_id").drop("key"), f"{out}/nodes")
