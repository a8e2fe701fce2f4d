-- upstream: direct upstream objects of mart_otif_canonical.
WITH @BASE@,
nl AS (SELECT node_id, MIN(layer) AS layer FROM lineage_nodes GROUP BY node_id)
SELECT e.src_node, nl.layer, CAST(SUM(weight) AS BIGINT) AS weight
FROM lineage_edges e LEFT JOIN nl ON e.src_node = nl.node_id
WHERE e.tgt_node = 'mart_otif_canonical' GROUP BY e.src_node, nl.layer
