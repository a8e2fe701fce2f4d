"""Declared schemas of the input tables and typed readers.

Every table is read with an explicit schema, so a file whose physical types
drift fails loudly instead of silently changing column types downstream.
Parquet column pruning and filter pushdown still apply: callers select the
columns they need and Catalyst pushes that projection into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
I = T.IntegerType()
L = T.LongType()
DBL = T.DoubleType()
TS = T.TimestampNTZType()
B = T.BooleanType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "purchase_orders": _schema(
        ("order_id", S), ("customer_id", S), ("part_id", S), ("supplier_id", S),
        ("plant_id", S), ("order_date", D), ("promised_delivery_date", D),
        ("supplier_commitment_date", D), ("quantity_ordered", I),
        ("unit_price", T.DecimalType(12, 2)), ("order_status", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "shipments": _schema(
        ("shipment_id", S), ("order_id", S), ("ship_date", D), ("carrier_eta", D),
        ("delivery_date", D), ("quantity_shipped", I), ("carrier", S),
        ("shipping_cost", T.DecimalType(10, 2)), ("created_at", TS), ("updated_at", TS),
    ),
    "questions": _schema(
        ("question_id", L), ("asked_at", TS), ("user_handle", S), ("question_text", S),
    ),
    "suppliers": _schema(
        ("supplier_id", S), ("supplier_name", S), ("country", S), ("region", S),
        ("reliability_score", DBL), ("lead_time_days_avg", I),
        ("created_at", TS), ("updated_at", TS),
    ),
    "parts": _schema(
        ("part_id", S), ("part_name", S), ("category", S),
        ("unit_cost", T.DecimalType(12, 2)), ("weight_kg", DBL), ("criticality", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "customers": _schema(
        ("customer_id", S), ("customer_name", S), ("segment", S), ("country", S),
        ("region", S), ("created_at", TS), ("updated_at", TS),
    ),
    "plants": _schema(
        ("plant_id", S), ("plant_name", S), ("country", S), ("region", S),
        ("capacity_units_per_day", I), ("created_at", TS), ("updated_at", TS),
    ),
    "metric_registry": _schema(
        ("metric_id", S), ("metric_name", S), ("metric_variant", S), ("description", S),
        ("metric_sql", S), ("unit", S), ("direction", S), ("owner_team", S),
        ("source_tables", S), ("source_columns", S), ("is_canonical", B),
        ("created_at", TS), ("updated_at", TS),
    ),
    "entity_types": _schema(
        ("entity_type_id", S), ("entity_name", S), ("description", S),
        ("source_table", S), ("primary_key_column", S), ("created_at", TS),
    ),
    "relationship_types": _schema(
        ("relationship_id", S), ("relationship_name", S), ("from_entity_type_id", S),
        ("to_entity_type_id", S), ("cardinality", S), ("join_column_from", S),
        ("join_column_to", S), ("description", S), ("created_at", TS),
    ),
    "lineage_nodes": _schema(("node_id", S), ("layer", S), ("schema_name", S)),
    "lineage_edges": _schema(
        ("edge_id", L), ("src_node", S), ("tgt_node", S), ("weight", I),
    ),
}

# Columns the loaders may rely on being present on every valid row.
REQUIRED: dict[str, list[str]] = {
    "purchase_orders": ["order_id", "customer_id", "part_id", "supplier_id", "plant_id",
                        "order_date", "promised_delivery_date",
                        "supplier_commitment_date", "quantity_ordered", "unit_price",
                        "order_status"],
    "shipments": ["shipment_id", "order_id", "ship_date", "carrier_eta",
                  "quantity_shipped", "carrier", "shipping_cost"],
    "questions": ["question_id", "asked_at", "user_handle"],
    "suppliers": ["supplier_id", "supplier_name", "country", "region",
                  "reliability_score", "lead_time_days_avg"],
    "parts": ["part_id", "part_name", "category", "unit_cost", "weight_kg", "criticality"],
    "customers": ["customer_id", "customer_name", "segment", "country", "region"],
    "plants": ["plant_id", "plant_name", "country", "region", "capacity_units_per_day"],
}

# Raw (bronze) tables, governance metadata (silver) tables.
RAW_TABLES = ["purchase_orders", "shipments", "suppliers", "parts", "customers",
              "plants", "questions"]
METADATA_TABLES = ["metric_registry", "entity_types", "relationship_types",
                   "lineage_nodes", "lineage_edges"]
INPUT_TABLES = RAW_TABLES + METADATA_TABLES

# Versioned tables: (id column, version column). The current state of an id is
# its row with the latest version.
VERSIONED: dict[str, str] = {
    "purchase_orders": "order_id",
    "shipments": "shipment_id",
    "suppliers": "supplier_id",
    "parts": "part_id",
    "customers": "customer_id",
    "plants": "plant_id",
    "metric_registry": "metric_id",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
