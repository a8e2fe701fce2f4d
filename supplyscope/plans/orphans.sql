-- orphans: non-presentation nodes without outgoing edges.
WITH @BASE@,
nl AS (SELECT node_id, MIN(layer) AS layer FROM lineage_nodes GROUP BY node_id)
SELECT node_id, layer, node_id IN (SELECT tgt_node FROM lineage_edges) AS has_inputs
FROM nl WHERE layer <> 'Presentation' AND node_id NOT IN (SELECT src_node FROM lineage_edges)
