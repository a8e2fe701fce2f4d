-- lead_time_range: portfolio weighted lead time, shortest and longest.
WITH @BASE@
SELECT * FROM lead_time_range_v
