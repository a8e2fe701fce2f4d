"""Supply network: supplier-to-plant and plant-to-customer links seen on orders,
and a bounded slice of it for display."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.sources.inputs import Inputs


def network_edges_of(orders: DataFrame) -> DataFrame:
    """Distinct links with the number of current orders on each (all statuses)."""
    sp = orders.groupBy(F.col("supplier_id").alias("from_id"),
                        F.col("plant_id").alias("to_id")).agg(F.count(F.lit(1)).alias("orders"))
    pc = orders.groupBy(F.col("plant_id").alias("from_id"),
                        F.col("customer_id").alias("to_id")).agg(F.count(F.lit(1)).alias("orders"))
    return (sp.select(F.lit("supplier_plant").alias("link_type"), "from_id", "to_id", "orders")
            .unionByName(pc.select(F.lit("plant_customer").alias("link_type"), "from_id",
                                   "to_id", "orders")))


def network_edges(spark, data_dir: str) -> DataFrame:
    """Supplier-to-plant and plant-to-customer links on orders, with order counts."""
    return network_edges_of(Inputs(spark, data_dir).orders)


def network_slice_of(inputs: Inputs, supplier_regions, customer_segments, cap: int) -> DataFrame:
    """Links among at most ``cap`` suppliers and ``cap`` customers of the chosen kinds.

    The kept node sets are bounded by ``cap`` (a sorted ``limit``), so they
    are broadcast; the link table is filtered with semi joins.
    """
    sups = (inputs.suppliers.filter(F.col("region").isin(list(supplier_regions)))
            .select(F.col("supplier_id").alias("from_id")).orderBy("from_id").limit(cap))
    custs = (inputs.customers.filter(F.col("segment").isin(list(customer_segments)))
             .select(F.col("customer_id").alias("to_id")).orderBy("to_id").limit(cap))
    edges = network_edges_of(inputs.orders)
    sp = (edges.filter(F.col("link_type") == "supplier_plant")
          .join(F.broadcast(sups), "from_id", "left_semi"))
    plants = sp.select(F.col("to_id").alias("from_id")).distinct()
    pc = (edges.filter(F.col("link_type") == "plant_customer")
          .join(F.broadcast(custs), "to_id", "left_semi")
          .join(plants, "from_id", "left_semi"))
    return sp.unionByName(pc).select("link_type", "from_id", "to_id", "orders")


def network_slice(spark, data_dir: str, supplier_regions=("APAC",),
                  customer_segments=("Enterprise",), cap: int = 20) -> DataFrame:
    """A bounded network view for chosen supplier regions and customer segments."""
    return network_slice_of(Inputs(spark, data_dir), supplier_regions, customer_segments, cap)


def network_totals_of(inputs: Inputs, supplier_regions, customer_segments) -> DataFrame:
    """One row: nodes and links of the chosen part of the network, without a cap."""
    def chosen(df: DataFrame, column: str, kept) -> DataFrame:
        return df.filter(F.col(column).isin(list(kept))) if kept else df

    sups = chosen(inputs.suppliers, "region", supplier_regions).select("supplier_id")
    custs = chosen(inputs.customers, "segment", customer_segments).select("customer_id")
    links = [inputs.orders.select(a, "plant_id").distinct().join(kept, a, "left_semi")
             for a, kept in (("supplier_id", sups), ("customer_id", custs))]
    counts = {"suppliers": sups, "plants": inputs.plants, "customers": custs,
              "supplier_plant_links": links[0], "plant_customer_links": links[1]}
    rows = [df.agg(F.count(F.lit(1)).alias(name)) for name, df in counts.items()]
    return (reduce(DataFrame.crossJoin, rows)
            .withColumn("connections", F.col("supplier_plant_links") + F.col("plant_customer_links")))


def network_totals(spark, data_dir: str, supplier_regions=("APAC",),
                   customer_segments=("Enterprise",)) -> DataFrame:
    """Size of the network for chosen supplier regions and customer segments; empty means all."""
    return network_totals_of(Inputs(spark, data_dir), supplier_regions, customer_segments)
