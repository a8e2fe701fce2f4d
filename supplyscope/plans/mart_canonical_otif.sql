-- mart_canonical_otif: see base_views.sql for its definition.
WITH @BASE@
SELECT * FROM mart_canonical_otif
