-- table_search: suppliers with a column matching gmbh or k.k., ignoring case.
WITH @BASE@
SELECT * FROM suppliers WHERE COALESCE(regexp_matches(CAST(supplier_id AS VARCHAR), '(?i)gmbh|k\.k\.'), FALSE) OR COALESCE(regexp_matches(CAST(supplier_name AS VARCHAR), '(?i)gmbh|k\.k\.'), FALSE) OR COALESCE(regexp_matches(CAST(country AS VARCHAR), '(?i)gmbh|k\.k\.'), FALSE) OR COALESCE(regexp_matches(CAST(region AS VARCHAR), '(?i)gmbh|k\.k\.'), FALSE) OR COALESCE(regexp_matches(CAST(reliability_score AS VARCHAR), '(?i)gmbh|k\.k\.'), FALSE) OR COALESCE(regexp_matches(CAST(lead_time_days_avg AS VARCHAR), '(?i)gmbh|k\.k\.'), FALSE) OR COALESCE(regexp_matches(CAST(created_at AS VARCHAR), '(?i)gmbh|k\.k\.'), FALSE) OR COALESCE(regexp_matches(CAST(updated_at AS VARCHAR), '(?i)gmbh|k\.k\.'), FALSE)
