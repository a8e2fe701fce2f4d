-- fill_detail: portfolio fill rate and perfect-order rate.
WITH @BASE@
SELECT * FROM fill_detail_v
