-- impact_closure: nodes downstream of shipments with the fewest hops.
WITH RECURSIVE @BASE@,
nl AS (SELECT node_id, MIN(layer) AS layer FROM lineage_nodes GROUP BY node_id),
walk(node_id, hops) AS (
  SELECT DISTINCT tgt_node, 1 FROM lineage_edges WHERE src_node = 'shipments'
  UNION
  SELECT e.tgt_node, w.hops + 1 FROM walk w JOIN lineage_edges e ON e.src_node = w.node_id
  WHERE w.hops < (SELECT COUNT(*) FROM lineage_edges)
)
SELECT w.node_id, nl.layer, CAST(MIN(hops) AS INTEGER) AS hops
FROM walk w LEFT JOIN nl ON w.node_id = nl.node_id GROUP BY w.node_id, nl.layer
