-- supplier_otif_league: suppliers by ERP OTIF, worst first.
WITH @BASE@
SELECT * FROM supplier_otif_league_v
