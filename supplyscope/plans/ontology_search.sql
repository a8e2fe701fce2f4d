-- ontology_search: metadata rows whose text contains 'order', ignoring case.
WITH @BASE@
SELECT 'entity' AS kind, entity_type_id AS id FROM entity_types WHERE COALESCE(contains(lower(entity_type_id), lower('order')), FALSE) OR COALESCE(contains(lower(entity_name), lower('order')), FALSE) OR COALESCE(contains(lower(description), lower('order')), FALSE) OR COALESCE(contains(lower(source_table), lower('order')), FALSE) OR COALESCE(contains(lower(primary_key_column), lower('order')), FALSE)
UNION ALL
SELECT 'relationship' AS kind, relationship_id AS id FROM relationship_types WHERE COALESCE(contains(lower(relationship_id), lower('order')), FALSE) OR COALESCE(contains(lower(relationship_name), lower('order')), FALSE) OR COALESCE(contains(lower(from_entity_type_id), lower('order')), FALSE) OR COALESCE(contains(lower(to_entity_type_id), lower('order')), FALSE) OR COALESCE(contains(lower(cardinality), lower('order')), FALSE) OR COALESCE(contains(lower(join_column_from), lower('order')), FALSE) OR COALESCE(contains(lower(join_column_to), lower('order')), FALSE) OR COALESCE(contains(lower(description), lower('order')), FALSE)
UNION ALL
SELECT 'metric' AS kind, metric_id AS id FROM metric_registry WHERE COALESCE(contains(lower(metric_id), lower('order')), FALSE) OR COALESCE(contains(lower(metric_name), lower('order')), FALSE) OR COALESCE(contains(lower(metric_variant), lower('order')), FALSE) OR COALESCE(contains(lower(description), lower('order')), FALSE) OR COALESCE(contains(lower(metric_sql), lower('order')), FALSE) OR COALESCE(contains(lower(unit), lower('order')), FALSE) OR COALESCE(contains(lower(direction), lower('order')), FALSE) OR COALESCE(contains(lower(owner_team), lower('order')), FALSE) OR COALESCE(contains(lower(source_tables), lower('order')), FALSE) OR COALESCE(contains(lower(source_columns), lower('order')), FALSE)
