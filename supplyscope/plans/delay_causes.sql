WITH @BASE@,
late AS (
  SELECT o.supplier_id, lower(trim(s.carrier, ' ')) AS carrier, s.delivery_date - o.promised_delivery_date AS late,
         s.delivery_date - s.carrier_eta AS after_eta, s.ship_date - o.supplier_commitment_date AS after_commitment
  FROM cur_shipments s JOIN cur_orders o ON s.order_id = o.order_id
  WHERE o.order_status = 'DELIVERED' AND s.delivery_date > o.promised_delivery_date
),
carried AS (SELECT *, greatest(0, least(late, after_eta)) AS by_carrier FROM late),
split AS (SELECT *, greatest(0, least(late - by_carrier, after_commitment)) AS by_supplier FROM carried)
SELECT supplier_id, carrier, COUNT(*) AS late_shipments, CAST(SUM(late) AS BIGINT) AS days_late,
       CAST(SUM(by_carrier) AS BIGINT) AS carrier_days, CAST(SUM(by_supplier) AS BIGINT) AS supplier_days,
       CAST(SUM(late - by_carrier - by_supplier) AS BIGINT) AS plan_days,
       COUNT(*) FILTER (after_eta <= 0 AND after_commitment <= 0) AS all_kept
FROM split GROUP BY supplier_id, carrier
