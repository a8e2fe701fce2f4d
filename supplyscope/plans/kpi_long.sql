-- kpi_long: KPIs per scope (overall, supplier, supplier region) in long form.
WITH @BASE@
SELECT * FROM kpi_long_v
