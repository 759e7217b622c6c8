-- same-day pairs within 1000 VND for 2024-05-31, else the 30 days up to it; one payment per bank line
WITH f AS {{fact_bank_txn}},
inflow AS (SELECT txn_id, txn_date, amount_vnd FROM f WHERE is_inflow AND amount_vnd > 0 AND txn_date IS NOT NULL),
flag AS (SELECT count(*) > 0 AS has_day FROM inflow WHERE txn_date = DATE '2024-05-31'),
b AS (
  SELECT inflow.*, flag.has_day FROM inflow CROSS JOIN flag
  WHERE (flag.has_day AND txn_date = DATE '2024-05-31')
     OR (NOT flag.has_day AND txn_date BETWEEN DATE '2024-05-02' AND DATE '2024-05-31')
), p AS (
  SELECT payment_id, payment_date, amount_vnd FROM {{stg_payments}} s
  WHERE is_successful AND payment_date BETWEEN DATE '2024-05-02' AND DATE '2024-05-31'
), c AS (
  SELECT b.txn_id, p.payment_id, b.amount_vnd AS ba, p.amount_vnd AS pa, abs(b.amount_vnd - p.amount_vnd) AS diff, b.has_day
  FROM b JOIN p ON p.payment_date = b.txn_date AND abs(b.amount_vnd - p.amount_vnd) <= 1000
), r1 AS (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY diff, payment_id) AS rn FROM c),
r2 AS (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY txn_id) AS rp FROM r1 WHERE rn = 1)
SELECT txn_id AS bank_txn_id, payment_id, ba AS bank_amount_vnd, pa AS payment_amount_vnd, diff AS difference_vnd,
       CASE WHEN has_day THEN 'day' ELSE 'last_30_days' END AS "window"
FROM r2 WHERE rp = 1
