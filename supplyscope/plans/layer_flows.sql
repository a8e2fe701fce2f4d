-- layer_flows: edge count and weight between layers, known nodes only.
WITH @BASE@,
nl AS (SELECT node_id, MIN(layer) AS layer FROM lineage_nodes GROUP BY node_id)
SELECT s.layer AS source_layer, t.layer AS target_layer, COUNT(*) AS edges, CAST(SUM(weight) AS BIGINT) AS weight
FROM lineage_edges e JOIN nl s ON e.src_node = s.node_id JOIN nl t ON e.tgt_node = t.node_id
GROUP BY ALL
