WITH @BASE@,
rows_ AS (
  SELECT o.supplier_id, CAST(s.delivery_date - o.order_date AS INTEGER) AS lead,
         o.order_date < DATE '2025-07-01' AS past, s.delivery_date <= o.promised_delivery_date AS on_time
  FROM cur_shipments s JOIN cur_orders o ON s.order_id = o.order_id
  WHERE o.order_status = 'DELIVERED' AND s.delivery_date IS NOT NULL
),
promise AS (
  SELECT supplier_id, MIN(lead) AS promise_days FROM rows_ r
  WHERE past AND 100 * (SELECT COUNT(*) FROM rows_ x WHERE x.supplier_id = r.supplier_id AND x.past AND x.lead <= r.lead)
              >= 95 * (SELECT COUNT(*) FROM rows_ x WHERE x.supplier_id = r.supplier_id AND x.past)
  GROUP BY supplier_id
),
counts AS (
  SELECT supplier_id, promise_days, COUNT(*) FILTER (past) AS h, COUNT(*) FILTER (NOT past) AS t,
         COUNT(*) FILTER (NOT past AND lead <= promise_days) AS kept, COUNT(*) FILTER (NOT past AND on_time) AS now_
  FROM rows_ JOIN promise USING (supplier_id) GROUP BY ALL
)
SELECT supplier_id, h AS history_shipments, promise_days, t AS test_shipments,
       ROUND(CAST(100 * kept AS DECIMAL(28,12)) / NULLIF(t, 0), 2) AS kept_rate,
       ROUND(CAST(100 * now_ AS DECIMAL(28,12)) / NULLIF(t, 0), 2) AS current_rate
FROM counts
