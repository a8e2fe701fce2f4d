-- supplier_risk_profile: per supplier risk sums, risk percentage and safe revenue.
WITH @BASE@
SELECT * FROM supplier_risk_profile_v
