-- legacy invoices: decoded dates, newest rate per currency, VND amount rounded to units
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY invoice_id NULLS LAST) AS rn FROM ar_invoices_raw
  ) WHERE rn = 1
), fx AS (
  SELECT currency, rate FROM (
    SELECT upper(trim(currency)) AS currency, rate_to_vnd AS rate,
           row_number() OVER (PARTITION BY upper(trim(currency)) ORDER BY effective_date DESC, rate_to_vnd DESC) AS rn
    FROM fx_rates WHERE rate_to_vnd IS NOT NULL AND effective_date IS NOT NULL
  ) WHERE rn = 1
), d AS (
  SELECT CAST(doc_id AS BIGINT) AS invoice_id, trim(cust_number) AS customer_code, trim(name_customer) AS customer_name,
         coalesce(CAST(try_strptime(substr(trim(posting_date), 1, 10), '%Y-%m-%d') AS DATE),
                  CAST(try_strptime(substr(trim(posting_date), 1, 10), '%Y/%m/%d') AS DATE)) AS posting_date,
         CASE WHEN due_in_date = floor(due_in_date)
              THEN CAST(try_strptime(lpad(CAST(CAST(due_in_date AS BIGINT) AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
         END AS due_date,
         coalesce(CAST(try_strptime(substr(trim(clear_date), 1, 10), '%Y-%m-%d') AS DATE),
                  CAST(try_strptime(substr(trim(clear_date), 1, 10), '%Y/%m/%d') AS DATE)) AS clear_date,
         upper(trim(invoice_currency)) AS currency, total_open_amount, is_open = 1 AS is_open
  FROM r
)
SELECT d.invoice_id, d.customer_code, d.customer_name, d.posting_date, d.due_date, d.clear_date, d.currency,
       CASE WHEN d.currency = 'VND' THEN 1.0 ELSE fx.rate END AS fx_rate,
       round(d.total_open_amount * CASE WHEN d.currency = 'VND' THEN 1.0 ELSE fx.rate END, 0) AS amount_vnd,
       d.is_open, CAST(d.clear_date - d.posting_date AS INTEGER) AS days_to_clear
FROM d LEFT JOIN fx ON d.currency = fx.currency
