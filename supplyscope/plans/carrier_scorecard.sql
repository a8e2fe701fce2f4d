WITH @BASE@
SELECT lower(trim(s.carrier)) AS carrier, COUNT(*) AS shipments,
       ROUND(CAST(100 * COUNT(*) FILTER (s.delivery_date <= s.carrier_eta) AS DECIMAL(28,12)) / COUNT(*), 2) AS on_time_rate,
       ROUND(CAST(100 * COUNT(*) FILTER (s.delivery_date <= s.carrier_eta AND s.quantity_shipped >= o.quantity_ordered)
             AS DECIMAL(28,12)) / COUNT(*), 2) AS otif_rate,
       COUNT(*) FILTER (s.delivery_date <= s.carrier_eta AND s.delivery_date > o.promised_delivery_date)
         AS eta_met_promise_missed,
       AVG(s.delivery_date - s.carrier_eta) AS mean_delay_days,
       CAST(SUM(s.shipping_cost) AS DOUBLE) / NULLIF(SUM(s.quantity_shipped), 0) AS cost_per_unit
FROM cur_shipments s JOIN cur_orders o ON s.order_id = o.order_id
WHERE o.order_status = 'DELIVERED' AND s.delivery_date IS NOT NULL
GROUP BY 1
