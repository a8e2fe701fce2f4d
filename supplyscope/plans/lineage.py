"""Lineage of the data flow: summary counts, layer flows, upstream objects,
downstream impact, build depth and orphans.

A node's layer is the smallest layer among its ``lineage_nodes`` rows (null
when the node has no row); edges may name nodes that are not registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.operators.graph import reachable
from supplyscope.sources.inputs import Inputs


def node_layers(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("node_id").agg(F.min("layer").alias("layer"))


def _edges_with_layers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    layers = node_layers(nodes)
    src = layers.select(F.col("node_id").alias("src_node"), F.col("layer").alias("source_layer"))
    tgt = layers.select(F.col("node_id").alias("tgt_node"), F.col("layer").alias("target_layer"))
    return edges.join(src, "src_node", "left").join(tgt, "tgt_node", "left")


def _summary(edges: DataFrame, scope: str) -> DataFrame:
    ends = (edges.select(F.col("src_node").alias("n"))
            .unionByName(edges.select(F.col("tgt_node").alias("n"))))
    counts = edges.agg(
        F.count(F.lit(1)).alias("edge_rows"),
        F.countDistinct("src_node", "tgt_node").alias("links"),
        F.countDistinct("src_node").alias("sources"),
        F.countDistinct("tgt_node").alias("targets"))
    nodes = ends.agg(F.countDistinct("n").alias("nodes"))
    return counts.crossJoin(nodes).select(F.lit(scope).alias("scope"), "edge_rows", "links",
                                          "sources", "targets", "nodes")


def lineage_summary_of(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    e = _edges_with_layers(nodes, edges)
    base = e.filter(F.col("source_layer").isin("Bronze", "Silver")
                    & (F.col("target_layer") == "Gold"))
    return _summary(e, "all").unionByName(_summary(base, "base_to_mart"))


def lineage_summary(spark, data_dir: str) -> DataFrame:
    """Edge, link, source, target and node counts, overall and base-to-mart."""
    inp = Inputs(spark, data_dir)
    return lineage_summary_of(inp.raw("lineage_nodes"), inp.raw("lineage_edges"))


def layer_flows_of(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    e = _edges_with_layers(nodes, edges)
    known = node_layers(nodes).select("node_id")
    e = (e.join(known.withColumnRenamed("node_id", "src_node"), "src_node", "left_semi")
          .join(known.withColumnRenamed("node_id", "tgt_node"), "tgt_node", "left_semi"))
    return e.groupBy("source_layer", "target_layer").agg(
        F.count(F.lit(1)).alias("edges"), F.sum("weight").cast("bigint").alias("weight"))


def layer_flows(spark, data_dir: str) -> DataFrame:
    """Edge counts and summed weights between layers, for a layer-to-layer diagram."""
    inp = Inputs(spark, data_dir)
    return layer_flows_of(inp.raw("lineage_nodes"), inp.raw("lineage_edges"))


def upstream_of(nodes: DataFrame, edges: DataFrame, node: str) -> DataFrame:
    into = edges.filter(F.col("tgt_node") == node)
    agg = into.groupBy("src_node").agg(F.sum("weight").cast("bigint").alias("weight"))
    layers = node_layers(nodes).withColumnRenamed("node_id", "src_node")
    return agg.join(layers, "src_node", "left").select("src_node", "layer", "weight")


def upstream(spark, data_dir: str, node: str = "mart_otif_canonical") -> DataFrame:
    """Direct upstream objects of one object, with layer and link weight."""
    inp = Inputs(spark, data_dir)
    return upstream_of(inp.raw("lineage_nodes"), inp.raw("lineage_edges"), node)


def _links(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src_node").alias("src"), F.col("tgt_node").alias("tgt"))


def impact_closure_of(nodes: DataFrame, edges: DataFrame, node: str) -> DataFrame:
    spark = edges.sparkSession
    start = spark.createDataFrame([(node,)], "node string")
    hit = reachable(_links(edges), start, 0, include_start=False)
    layers = node_layers(nodes).withColumnRenamed("node_id", "node")
    return (hit.join(layers, "node", "left")
               .select(F.col("node").alias("node_id"), "layer", F.col("hops").cast("int")))


def impact_closure(spark, data_dir: str, node: str = "shipments") -> DataFrame:
    """Everything downstream of a changed object with the fewest hops to it."""
    inp = Inputs(spark, data_dir)
    return impact_closure_of(inp.raw("lineage_nodes"), inp.raw("lineage_edges"), node)


def impact_severity_of(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per Bronze or Silver object: what depends on it, and how serious a change is.

    Severity follows the strongest single dependency; without any it is low.
    """
    layers = node_layers(nodes)
    sources = layers.filter(F.col("layer").isin("Bronze", "Silver"))
    start = sources.select(F.col("node_id").alias("source"), F.col("node_id").alias("node"))
    hit = (reachable(_links(edges), start, 0, include_start=False).filter("node != source")
           .join(layers.withColumnRenamed("node_id", "node"), "node", "left"))
    counts = hit.groupBy(F.col("source").alias("node_id")).agg(
        F.count(F.lit(1)).alias("downstream"),
        F.count_if(F.col("layer") == "Gold").alias("gold_objects"),
        F.count_if(F.col("layer") == "Presentation").alias("reports"))
    strongest = (edges.filter("src_node != tgt_node").groupBy(F.col("src_node").alias("node_id"))
                 .agg(F.max("weight").alias("_weight")))
    severity = (F.when(F.col("downstream").isNull(), "low").when(F.col("_weight") >= 5, "critical")
                .when(F.col("_weight") >= 2, "high").otherwise("medium"))
    return (sources.join(counts, "node_id", "left").join(strongest, "node_id", "left")
            .select("node_id", "layer",
                    *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                      for c in ("downstream", "gold_objects", "reports")],
                    severity.alias("severity")))


def impact_severity(spark, data_dir: str) -> DataFrame:
    """How serious a change to each source table would be for everything built on it."""
    inp = Inputs(spark, data_dir)
    return impact_severity_of(inp.raw("lineage_nodes"), inp.raw("lineage_edges"))


def lineage_depth_of(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    layers = node_layers(nodes)
    every = (nodes.select("node_id")
             .unionByName(edges.select(F.col("src_node").alias("node_id")))
             .unionByName(edges.select(F.col("tgt_node").alias("node_id"))).distinct())
    every = every.join(layers, "node_id", "left")
    bronze = every.filter(F.col("layer") == "Bronze").select(F.col("node_id").alias("node"))
    dist = reachable(_links(edges), bronze, 0, include_start=True)
    return (every.join(dist.withColumnRenamed("node", "node_id"), "node_id", "left")
                 .select("node_id", "layer", F.col("hops").cast("int").alias("depth")))


def lineage_depth(spark, data_dir: str) -> DataFrame:
    """Fewest hops of every object from raw (Bronze) data: its build wave."""
    inp = Inputs(spark, data_dir)
    return lineage_depth_of(inp.raw("lineage_nodes"), inp.raw("lineage_edges"))


def orphans_of(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    layers = node_layers(nodes).filter(F.col("layer") != "Presentation")
    feeding = edges.select(F.col("src_node").alias("node_id"))
    fed = edges.select(F.col("tgt_node").alias("node_id")).distinct().withColumn("_in", F.lit(True))
    return (layers.join(feeding, "node_id", "left_anti")
                  .join(fed, "node_id", "left")
                  .select("node_id", "layer",
                          F.coalesce(F.col("_in"), F.lit(False)).alias("has_inputs")))


def orphans(spark, data_dir: str) -> DataFrame:
    """Non-presentation objects that feed nothing, and whether anything feeds them."""
    inp = Inputs(spark, data_dir)
    return orphans_of(inp.raw("lineage_nodes"), inp.raw("lineage_edges"))
