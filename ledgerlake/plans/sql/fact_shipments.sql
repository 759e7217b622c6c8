-- shipment fact with on-time flag and satisfaction band
SELECT shipment_id, CAST(strftime(ship_date, '%Y%m%d') AS INTEGER) AS date_key, carrier, service_level, delivery_status,
       transit_days, CASE WHEN delivery_status = 'delivered' THEN transit_days <= promised_days END AS is_on_time,
       CASE WHEN rating >= 4 THEN 'GOOD' WHEN rating = 3 THEN 'NEUTRAL' WHEN rating <= 2 THEN 'POOR' END AS satisfaction
FROM {{stg_shipments}} s
