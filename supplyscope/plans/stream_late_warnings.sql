WITH @BASE@
SELECT s.shipment_id, s.order_id, o.customer_id, o.plant_id, o.supplier_id, o.promised_delivery_date, s.carrier_eta,
       CAST(s.carrier_eta - o.promised_delivery_date AS INTEGER) AS expected_days_late, s.quantity_shipped * o.unit_price AS value
FROM cur_shipments s JOIN cur_orders o ON s.order_id = o.order_id
WHERE s.delivery_date IS NULL AND o.order_status = 'SHIPPED' AND s.carrier_eta > o.promised_delivery_date
