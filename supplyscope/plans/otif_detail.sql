-- otif_detail: passed, total and OTIF rate to two decimals per definition.
WITH @BASE@
SELECT * FROM otif_detail_v
