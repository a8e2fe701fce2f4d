-- column_profile: every input column with type, position, null and exact distinct counts.
WITH @BASE@
SELECT 'purchase_orders' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST(1 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("order_id" IS NULL) AS null_count, COUNT(DISTINCT "order_id") AS distinct_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, CAST(2 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("customer_id" IS NULL) AS null_count, COUNT(DISTINCT "customer_id") AS distinct_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'part_id' AS column_name, 'string' AS data_type, CAST(3 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("part_id" IS NULL) AS null_count, COUNT(DISTINCT "part_id") AS distinct_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'supplier_id' AS column_name, 'string' AS data_type, CAST(4 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("supplier_id" IS NULL) AS null_count, COUNT(DISTINCT "supplier_id") AS distinct_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'plant_id' AS column_name, 'string' AS data_type, CAST(5 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("plant_id" IS NULL) AS null_count, COUNT(DISTINCT "plant_id") AS distinct_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'order_date' AS column_name, 'date' AS data_type, CAST(6 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("order_date" IS NULL) AS null_count, COUNT(DISTINCT "order_date") AS distinct_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'promised_delivery_date' AS column_name, 'date' AS data_type, CAST(7 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("promised_delivery_date" IS NULL) AS null_count, COUNT(DISTINCT "promised_delivery_date") AS distinct_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'supplier_commitment_date' AS column_name, 'date' AS data_type, CAST(8 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("supplier_commitment_date" IS NULL) AS null_count, COUNT(DISTINCT "supplier_commitment_date") AS distinct_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'quantity_ordered' AS column_name, 'int' AS data_type, CAST(9 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("quantity_ordered" IS NULL) AS null_count, COUNT(DISTINCT "quantity_ordered") AS distinct_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'unit_price' AS column_name, 'decimal(12,2)' AS data_type, CAST(10 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("unit_price" IS NULL) AS null_count, COUNT(DISTINCT "unit_price") AS distinct_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'order_status' AS column_name, 'string' AS data_type, CAST(11 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("order_status" IS NULL) AS null_count, COUNT(DISTINCT "order_status") AS distinct_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(12 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("created_at" IS NULL) AS null_count, COUNT(DISTINCT "created_at") AS distinct_count FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(13 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("updated_at" IS NULL) AS null_count, COUNT(DISTINCT "updated_at") AS distinct_count FROM purchase_orders
UNION ALL
SELECT 'shipments' AS table_name, 'shipment_id' AS column_name, 'string' AS data_type, CAST(1 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("shipment_id" IS NULL) AS null_count, COUNT(DISTINCT "shipment_id") AS distinct_count FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST(2 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("order_id" IS NULL) AS null_count, COUNT(DISTINCT "order_id") AS distinct_count FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'ship_date' AS column_name, 'date' AS data_type, CAST(3 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("ship_date" IS NULL) AS null_count, COUNT(DISTINCT "ship_date") AS distinct_count FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'carrier_eta' AS column_name, 'date' AS data_type, CAST(4 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("carrier_eta" IS NULL) AS null_count, COUNT(DISTINCT "carrier_eta") AS distinct_count FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'delivery_date' AS column_name, 'date' AS data_type, CAST(5 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("delivery_date" IS NULL) AS null_count, COUNT(DISTINCT "delivery_date") AS distinct_count FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'quantity_shipped' AS column_name, 'int' AS data_type, CAST(6 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("quantity_shipped" IS NULL) AS null_count, COUNT(DISTINCT "quantity_shipped") AS distinct_count FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'carrier' AS column_name, 'string' AS data_type, CAST(7 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("carrier" IS NULL) AS null_count, COUNT(DISTINCT "carrier") AS distinct_count FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'shipping_cost' AS column_name, 'decimal(10,2)' AS data_type, CAST(8 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("shipping_cost" IS NULL) AS null_count, COUNT(DISTINCT "shipping_cost") AS distinct_count FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(9 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("created_at" IS NULL) AS null_count, COUNT(DISTINCT "created_at") AS distinct_count FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(10 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("updated_at" IS NULL) AS null_count, COUNT(DISTINCT "updated_at") AS distinct_count FROM shipments
UNION ALL
SELECT 'suppliers' AS table_name, 'supplier_id' AS column_name, 'string' AS data_type, CAST(1 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("supplier_id" IS NULL) AS null_count, COUNT(DISTINCT "supplier_id") AS distinct_count FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'supplier_name' AS column_name, 'string' AS data_type, CAST(2 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("supplier_name" IS NULL) AS null_count, COUNT(DISTINCT "supplier_name") AS distinct_count FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'country' AS column_name, 'string' AS data_type, CAST(3 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("country" IS NULL) AS null_count, COUNT(DISTINCT "country") AS distinct_count FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'region' AS column_name, 'string' AS data_type, CAST(4 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("region" IS NULL) AS null_count, COUNT(DISTINCT "region") AS distinct_count FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'reliability_score' AS column_name, 'double' AS data_type, CAST(5 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("reliability_score" IS NULL) AS null_count, COUNT(DISTINCT "reliability_score") AS distinct_count FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'lead_time_days_avg' AS column_name, 'int' AS data_type, CAST(6 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("lead_time_days_avg" IS NULL) AS null_count, COUNT(DISTINCT "lead_time_days_avg") AS distinct_count FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(7 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("created_at" IS NULL) AS null_count, COUNT(DISTINCT "created_at") AS distinct_count FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(8 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("updated_at" IS NULL) AS null_count, COUNT(DISTINCT "updated_at") AS distinct_count FROM suppliers
UNION ALL
SELECT 'parts' AS table_name, 'part_id' AS column_name, 'string' AS data_type, CAST(1 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("part_id" IS NULL) AS null_count, COUNT(DISTINCT "part_id") AS distinct_count FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'part_name' AS column_name, 'string' AS data_type, CAST(2 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("part_name" IS NULL) AS null_count, COUNT(DISTINCT "part_name") AS distinct_count FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'category' AS column_name, 'string' AS data_type, CAST(3 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("category" IS NULL) AS null_count, COUNT(DISTINCT "category") AS distinct_count FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'unit_cost' AS column_name, 'decimal(12,2)' AS data_type, CAST(4 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("unit_cost" IS NULL) AS null_count, COUNT(DISTINCT "unit_cost") AS distinct_count FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'weight_kg' AS column_name, 'double' AS data_type, CAST(5 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("weight_kg" IS NULL) AS null_count, COUNT(DISTINCT "weight_kg") AS distinct_count FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'criticality' AS column_name, 'string' AS data_type, CAST(6 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("criticality" IS NULL) AS null_count, COUNT(DISTINCT "criticality") AS distinct_count FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(7 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("created_at" IS NULL) AS null_count, COUNT(DISTINCT "created_at") AS distinct_count FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(8 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("updated_at" IS NULL) AS null_count, COUNT(DISTINCT "updated_at") AS distinct_count FROM parts
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, CAST(1 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("customer_id" IS NULL) AS null_count, COUNT(DISTINCT "customer_id") AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_name' AS column_name, 'string' AS data_type, CAST(2 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("customer_name" IS NULL) AS null_count, COUNT(DISTINCT "customer_name") AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'segment' AS column_name, 'string' AS data_type, CAST(3 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("segment" IS NULL) AS null_count, COUNT(DISTINCT "segment") AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'country' AS column_name, 'string' AS data_type, CAST(4 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("country" IS NULL) AS null_count, COUNT(DISTINCT "country") AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'region' AS column_name, 'string' AS data_type, CAST(5 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("region" IS NULL) AS null_count, COUNT(DISTINCT "region") AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(6 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("created_at" IS NULL) AS null_count, COUNT(DISTINCT "created_at") AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(7 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("updated_at" IS NULL) AS null_count, COUNT(DISTINCT "updated_at") AS distinct_count FROM customers
UNION ALL
SELECT 'plants' AS table_name, 'plant_id' AS column_name, 'string' AS data_type, CAST(1 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("plant_id" IS NULL) AS null_count, COUNT(DISTINCT "plant_id") AS distinct_count FROM plants
UNION ALL
SELECT 'plants' AS table_name, 'plant_name' AS column_name, 'string' AS data_type, CAST(2 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("plant_name" IS NULL) AS null_count, COUNT(DISTINCT "plant_name") AS distinct_count FROM plants
UNION ALL
SELECT 'plants' AS table_name, 'country' AS column_name, 'string' AS data_type, CAST(3 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("country" IS NULL) AS null_count, COUNT(DISTINCT "country") AS distinct_count FROM plants
UNION ALL
SELECT 'plants' AS table_name, 'region' AS column_name, 'string' AS data_type, CAST(4 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("region" IS NULL) AS null_count, COUNT(DISTINCT "region") AS distinct_count FROM plants
UNION ALL
SELECT 'plants' AS table_name, 'capacity_units_per_day' AS column_name, 'int' AS data_type, CAST(5 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("capacity_units_per_day" IS NULL) AS null_count, COUNT(DISTINCT "capacity_units_per_day") AS distinct_count FROM plants
UNION ALL
SELECT 'plants' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(6 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("created_at" IS NULL) AS null_count, COUNT(DISTINCT "created_at") AS distinct_count FROM plants
UNION ALL
SELECT 'plants' AS table_name, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(7 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("updated_at" IS NULL) AS null_count, COUNT(DISTINCT "updated_at") AS distinct_count FROM plants
UNION ALL
SELECT 'questions' AS table_name, 'question_id' AS column_name, 'bigint' AS data_type, CAST(1 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("question_id" IS NULL) AS null_count, COUNT(DISTINCT "question_id") AS distinct_count FROM questions
UNION ALL
SELECT 'questions' AS table_name, 'asked_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(2 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("asked_at" IS NULL) AS null_count, COUNT(DISTINCT "asked_at") AS distinct_count FROM questions
UNION ALL
SELECT 'questions' AS table_name, 'user_handle' AS column_name, 'string' AS data_type, CAST(3 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("user_handle" IS NULL) AS null_count, COUNT(DISTINCT "user_handle") AS distinct_count FROM questions
UNION ALL
SELECT 'questions' AS table_name, 'question_text' AS column_name, 'string' AS data_type, CAST(4 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("question_text" IS NULL) AS null_count, COUNT(DISTINCT "question_text") AS distinct_count FROM questions
UNION ALL
SELECT 'metric_registry' AS table_name, 'metric_id' AS column_name, 'string' AS data_type, CAST(1 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("metric_id" IS NULL) AS null_count, COUNT(DISTINCT "metric_id") AS distinct_count FROM metric_registry
UNION ALL
SELECT 'metric_registry' AS table_name, 'metric_name' AS column_name, 'string' AS data_type, CAST(2 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("metric_name" IS NULL) AS null_count, COUNT(DISTINCT "metric_name") AS distinct_count FROM metric_registry
UNION ALL
SELECT 'metric_registry' AS table_name, 'metric_variant' AS column_name, 'string' AS data_type, CAST(3 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("metric_variant" IS NULL) AS null_count, COUNT(DISTINCT "metric_variant") AS distinct_count FROM metric_registry
UNION ALL
SELECT 'metric_registry' AS table_name, 'description' AS column_name, 'string' AS data_type, CAST(4 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("description" IS NULL) AS null_count, COUNT(DISTINCT "description") AS distinct_count FROM metric_registry
UNION ALL
SELECT 'metric_registry' AS table_name, 'metric_sql' AS column_name, 'string' AS data_type, CAST(5 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("metric_sql" IS NULL) AS null_count, COUNT(DISTINCT "metric_sql") AS distinct_count FROM metric_registry
UNION ALL
SELECT 'metric_registry' AS table_name, 'unit' AS column_name, 'string' AS data_type, CAST(6 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("unit" IS NULL) AS null_count, COUNT(DISTINCT "unit") AS distinct_count FROM metric_registry
UNION ALL
SELECT 'metric_registry' AS table_name, 'direction' AS column_name, 'string' AS data_type, CAST(7 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("direction" IS NULL) AS null_count, COUNT(DISTINCT "direction") AS distinct_count FROM metric_registry
UNION ALL
SELECT 'metric_registry' AS table_name, 'owner_team' AS column_name, 'string' AS data_type, CAST(8 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("owner_team" IS NULL) AS null_count, COUNT(DISTINCT "owner_team") AS distinct_count FROM metric_registry
UNION ALL
SELECT 'metric_registry' AS table_name, 'source_tables' AS column_name, 'string' AS data_type, CAST(9 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("source_tables" IS NULL) AS null_count, COUNT(DISTINCT "source_tables") AS distinct_count FROM metric_registry
UNION ALL
SELECT 'metric_registry' AS table_name, 'source_columns' AS column_name, 'string' AS data_type, CAST(10 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("source_columns" IS NULL) AS null_count, COUNT(DISTINCT "source_columns") AS distinct_count FROM metric_registry
UNION ALL
SELECT 'metric_registry' AS table_name, 'is_canonical' AS column_name, 'boolean' AS data_type, CAST(11 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("is_canonical" IS NULL) AS null_count, COUNT(DISTINCT "is_canonical") AS distinct_count FROM metric_registry
UNION ALL
SELECT 'metric_registry' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(12 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("created_at" IS NULL) AS null_count, COUNT(DISTINCT "created_at") AS distinct_count FROM metric_registry
UNION ALL
SELECT 'metric_registry' AS table_name, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(13 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("updated_at" IS NULL) AS null_count, COUNT(DISTINCT "updated_at") AS distinct_count FROM metric_registry
UNION ALL
SELECT 'entity_types' AS table_name, 'entity_type_id' AS column_name, 'string' AS data_type, CAST(1 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("entity_type_id" IS NULL) AS null_count, COUNT(DISTINCT "entity_type_id") AS distinct_count FROM entity_types
UNION ALL
SELECT 'entity_types' AS table_name, 'entity_name' AS column_name, 'string' AS data_type, CAST(2 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("entity_name" IS NULL) AS null_count, COUNT(DISTINCT "entity_name") AS distinct_count FROM entity_types
UNION ALL
SELECT 'entity_types' AS table_name, 'description' AS column_name, 'string' AS data_type, CAST(3 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("description" IS NULL) AS null_count, COUNT(DISTINCT "description") AS distinct_count FROM entity_types
UNION ALL
SELECT 'entity_types' AS table_name, 'source_table' AS column_name, 'string' AS data_type, CAST(4 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("source_table" IS NULL) AS null_count, COUNT(DISTINCT "source_table") AS distinct_count FROM entity_types
UNION ALL
SELECT 'entity_types' AS table_name, 'primary_key_column' AS column_name, 'string' AS data_type, CAST(5 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("primary_key_column" IS NULL) AS null_count, COUNT(DISTINCT "primary_key_column") AS distinct_count FROM entity_types
UNION ALL
SELECT 'entity_types' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(6 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("created_at" IS NULL) AS null_count, COUNT(DISTINCT "created_at") AS distinct_count FROM entity_types
UNION ALL
SELECT 'relationship_types' AS table_name, 'relationship_id' AS column_name, 'string' AS data_type, CAST(1 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("relationship_id" IS NULL) AS null_count, COUNT(DISTINCT "relationship_id") AS distinct_count FROM relationship_types
UNION ALL
SELECT 'relationship_types' AS table_name, 'relationship_name' AS column_name, 'string' AS data_type, CAST(2 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("relationship_name" IS NULL) AS null_count, COUNT(DISTINCT "relationship_name") AS distinct_count FROM relationship_types
UNION ALL
SELECT 'relationship_types' AS table_name, 'from_entity_type_id' AS column_name, 'string' AS data_type, CAST(3 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("from_entity_type_id" IS NULL) AS null_count, COUNT(DISTINCT "from_entity_type_id") AS distinct_count FROM relationship_types
UNION ALL
SELECT 'relationship_types' AS table_name, 'to_entity_type_id' AS column_name, 'string' AS data_type, CAST(4 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("to_entity_type_id" IS NULL) AS null_count, COUNT(DISTINCT "to_entity_type_id") AS distinct_count FROM relationship_types
UNION ALL
SELECT 'relationship_types' AS table_name, 'cardinality' AS column_name, 'string' AS data_type, CAST(5 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("cardinality" IS NULL) AS null_count, COUNT(DISTINCT "cardinality") AS distinct_count FROM relationship_types
UNION ALL
SELECT 'relationship_types' AS table_name, 'join_column_from' AS column_name, 'string' AS data_type, CAST(6 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("join_column_from" IS NULL) AS null_count, COUNT(DISTINCT "join_column_from") AS distinct_count FROM relationship_types
UNION ALL
SELECT 'relationship_types' AS table_name, 'join_column_to' AS column_name, 'string' AS data_type, CAST(7 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("join_column_to" IS NULL) AS null_count, COUNT(DISTINCT "join_column_to") AS distinct_count FROM relationship_types
UNION ALL
SELECT 'relationship_types' AS table_name, 'description' AS column_name, 'string' AS data_type, CAST(8 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("description" IS NULL) AS null_count, COUNT(DISTINCT "description") AS distinct_count FROM relationship_types
UNION ALL
SELECT 'relationship_types' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(9 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("created_at" IS NULL) AS null_count, COUNT(DISTINCT "created_at") AS distinct_count FROM relationship_types
UNION ALL
SELECT 'lineage_nodes' AS table_name, 'node_id' AS column_name, 'string' AS data_type, CAST(1 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("node_id" IS NULL) AS null_count, COUNT(DISTINCT "node_id") AS distinct_count FROM lineage_nodes
UNION ALL
SELECT 'lineage_nodes' AS table_name, 'layer' AS column_name, 'string' AS data_type, CAST(2 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("layer" IS NULL) AS null_count, COUNT(DISTINCT "layer") AS distinct_count FROM lineage_nodes
UNION ALL
SELECT 'lineage_nodes' AS table_name, 'schema_name' AS column_name, 'string' AS data_type, CAST(3 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("schema_name" IS NULL) AS null_count, COUNT(DISTINCT "schema_name") AS distinct_count FROM lineage_nodes
UNION ALL
SELECT 'lineage_edges' AS table_name, 'edge_id' AS column_name, 'bigint' AS data_type, CAST(1 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("edge_id" IS NULL) AS null_count, COUNT(DISTINCT "edge_id") AS distinct_count FROM lineage_edges
UNION ALL
SELECT 'lineage_edges' AS table_name, 'src_node' AS column_name, 'string' AS data_type, CAST(2 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("src_node" IS NULL) AS null_count, COUNT(DISTINCT "src_node") AS distinct_count FROM lineage_edges
UNION ALL
SELECT 'lineage_edges' AS table_name, 'tgt_node' AS column_name, 'string' AS data_type, CAST(3 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("tgt_node" IS NULL) AS null_count, COUNT(DISTINCT "tgt_node") AS distinct_count FROM lineage_edges
UNION ALL
SELECT 'lineage_edges' AS table_name, 'weight' AS column_name, 'int' AS data_type, CAST(4 AS INTEGER) AS ordinal, COUNT(*) AS row_count, COUNT_IF("weight" IS NULL) AS null_count, COUNT(DISTINCT "weight") AS distinct_count FROM lineage_edges
