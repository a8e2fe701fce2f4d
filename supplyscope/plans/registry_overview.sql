SELECT status, COUNT(metric_id) AS metrics, COUNT(*) FILTER (is_canonical) AS canonical,
       COUNT(DISTINCT owner_team) AS owner_teams
FROM (VALUES ('All'), ('Canonical Only'), ('Variants Only')) AS s(status)
LEFT JOIN metric_registry ON status = 'All' OR is_canonical = (status = 'Canonical Only')
GROUP BY status
