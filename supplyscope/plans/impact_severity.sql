WITH RECURSIVE layers AS (SELECT node_id, MIN(layer) AS layer FROM lineage_nodes GROUP BY node_id),
reached(source, node) AS (
  SELECT node_id, tgt_node FROM layers JOIN lineage_edges ON src_node = node_id WHERE layer IN ('Bronze', 'Silver')
  UNION
  SELECT source, tgt_node FROM reached JOIN lineage_edges ON src_node = node
),
counts AS (
  SELECT source, COUNT(*) AS downstream, COUNT(*) FILTER (layer = 'Gold') AS gold_objects,
         COUNT(*) FILTER (layer = 'Presentation') AS reports
  FROM reached LEFT JOIN layers ON node = node_id WHERE node <> source GROUP BY source
),
strongest AS (SELECT src_node, MAX(weight) AS w FROM lineage_edges WHERE src_node <> tgt_node GROUP BY src_node)
SELECT node_id, layer, COALESCE(downstream, 0) AS downstream, COALESCE(gold_objects, 0) AS gold_objects,
       COALESCE(reports, 0) AS reports,
       CASE WHEN downstream IS NULL THEN 'low' WHEN w >= 5 THEN 'critical' WHEN w >= 2 THEN 'high' ELSE 'medium' END
         AS severity
FROM layers LEFT JOIN counts ON source = node_id LEFT JOIN strongest ON src_node = node_id
WHERE layer IN ('Bronze', 'Silver')
