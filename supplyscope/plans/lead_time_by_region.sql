-- lead_time_by_region: weighted lead time per supplier region with slowest and fastest.
WITH @BASE@
SELECT * FROM lead_time_by_region_v
