-- kpi_headline: one-row executive KPI set over the seven marts.
WITH @BASE@
SELECT * FROM kpi_headline_v
