-- top_suppliers_risk: ten supplier names with the most revenue at risk.
WITH @BASE@
SELECT * FROM top_suppliers_risk_v
