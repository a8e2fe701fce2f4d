-- canonical_metric: canonical definition per metric name and whether exactly one exists.
WITH @BASE@
SELECT metric_name, COUNT(*) AS variants, COUNT_IF(is_canonical) AS canonical_count,
       MIN(metric_id) FILTER (WHERE is_canonical) AS canonical_metric_id,
       arg_min_null(metric_variant, metric_id) FILTER (WHERE is_canonical) AS canonical_variant,
       arg_min_null(owner_team, metric_id) FILTER (WHERE is_canonical) AS canonical_owner,
       CASE WHEN COUNT_IF(is_canonical) = 1 THEN 'ok' WHEN COUNT_IF(is_canonical) = 0 THEN 'missing' ELSE 'duplicate' END AS status
FROM metric_registry GROUP BY metric_name
