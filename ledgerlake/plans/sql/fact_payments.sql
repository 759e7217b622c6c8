-- payment fact from clean order payments
SELECT payment_id, CAST(strftime(coalesce(payment_date, order_date), '%Y%m%d') AS INTEGER) AS date_key, customer_no,
       customer_email, method, status, amount_vnd, is_successful, status = 'refunded' AS is_refund,
       CAST(payment_date - order_date AS INTEGER) AS days_to_pay
FROM {{stg_payments}} s
