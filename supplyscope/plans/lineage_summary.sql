-- lineage_summary: edge, link, source, target and node counts, overall and base-to-mart.
WITH @BASE@,
nl AS (SELECT node_id, MIN(layer) AS layer FROM lineage_nodes GROUP BY node_id),
e AS (
  SELECT x.*, s.layer AS sl, t.layer AS tl FROM lineage_edges x
  LEFT JOIN nl s ON x.src_node = s.node_id LEFT JOIN nl t ON x.tgt_node = t.node_id
),
b AS (SELECT * FROM e WHERE sl IN ('Bronze', 'Silver') AND tl = 'Gold')
SELECT 'all' AS scope, COUNT(*) AS edge_rows, COUNT(DISTINCT (src_node, tgt_node)) AS links,
       COUNT(DISTINCT src_node) AS sources, COUNT(DISTINCT tgt_node) AS targets,
       (SELECT COUNT(DISTINCT n) FROM (SELECT src_node AS n FROM e UNION ALL SELECT tgt_node FROM e)) AS nodes
FROM e
UNION ALL
SELECT 'base_to_mart', COUNT(*), COUNT(DISTINCT (src_node, tgt_node)), COUNT(DISTINCT src_node),
       COUNT(DISTINCT tgt_node),
       (SELECT COUNT(DISTINCT n) FROM (SELECT src_node AS n FROM b UNION ALL SELECT tgt_node FROM b))
FROM b
