-- upsert_shipments: the current shipment table, newest version per shipment_id.
WITH @BASE@
SELECT * FROM cur_shipments
