-- lineage_depth: fewest hops of every node from any Bronze node.
WITH RECURSIVE @BASE@,
nl AS (SELECT node_id, MIN(layer) AS layer FROM lineage_nodes GROUP BY node_id),
nodes AS (
  SELECT node_id FROM lineage_nodes UNION SELECT src_node FROM lineage_edges UNION SELECT tgt_node FROM lineage_edges
),
walk(node_id, hops) AS (
  SELECT node_id, 0 FROM nl WHERE layer = 'Bronze'
  UNION
  SELECT e.tgt_node, w.hops + 1 FROM walk w JOIN lineage_edges e ON e.src_node = w.node_id
  WHERE w.hops < (SELECT COUNT(*) FROM lineage_edges)
)
SELECT n.node_id, nl.layer, CAST((SELECT MIN(hops) FROM walk w WHERE w.node_id = n.node_id) AS INTEGER) AS depth
FROM nodes n LEFT JOIN nl ON n.node_id = nl.node_id
