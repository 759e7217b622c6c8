-- bank inflows matched one-to-one to successful payments (plain range join), unmatched inflows kept
WITH f AS {{fact_bank_txn}},
l AS (
  SELECT txn_id AS bank_txn_id, txn_date AS bank_date, amount_vnd AS bank_amount_vnd, lower(trim(counterparty_name)) AS cp
  FROM f WHERE is_inflow AND amount_vnd > 0 AND txn_date IS NOT NULL
), r AS (
  SELECT payment_id, payment_date, amount_vnd AS payment_amount_vnd,
         lower(split_part(customer_email, '@', 1)) AS local_part
  FROM {{stg_payments}} s WHERE is_successful AND payment_date IS NOT NULL
), c AS (
  SELECT l.*, r.*, abs(l.bank_amount_vnd - r.payment_amount_vnd) AS adiff,
         abs(CAST(r.payment_date - l.bank_date AS INTEGER)) AS gap
  FROM l JOIN r ON abs(CAST(r.payment_date - l.bank_date AS INTEGER)) <= 7
               AND abs(l.bank_amount_vnd - r.payment_amount_vnd) / l.bank_amount_vnd <= 0.10
), s AS (
  SELECT *,
    CASE WHEN adiff <= 100000 THEN 40 WHEN adiff / bank_amount_vnd <= 0.01 THEN 30
         WHEN adiff / bank_amount_vnd <= 0.05 THEN 10 ELSE 0 END AS amount_score,
    CASE WHEN gap = 0 THEN 40 WHEN gap = 1 THEN 30 WHEN gap <= 3 THEN 20 WHEN gap <= 7 THEN 10 ELSE 0 END AS date_score,
    CASE WHEN local_part IS NOT NULL AND local_part <> '' AND cp = local_part THEN 20
         WHEN local_part IS NOT NULL AND local_part <> '' AND strpos(cp, local_part) > 0 THEN 10 ELSE 0 END AS name_score
  FROM c
), t AS (
  SELECT *, amount_score + date_score + name_score AS total_score FROM s
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY bank_txn_id ORDER BY total_score DESC, adiff, gap, payment_id) AS rb,
    row_number() OVER (PARTITION BY payment_id ORDER BY total_score DESC, adiff, gap, bank_txn_id) AS rp
  FROM t
), m AS (
  SELECT bank_txn_id, bank_date, bank_amount_vnd, payment_id, payment_date, payment_amount_vnd,
         amount_score, date_score, name_score, total_score,
         CASE WHEN total_score >= 80 THEN 'HIGH' WHEN total_score >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS match_confidence
  FROM ranked WHERE rb = 1 AND rp = 1 AND total_score >= 30
)
SELECT bank_txn_id || '_' || CAST(payment_id AS VARCHAR) AS match_key, * FROM m
UNION ALL
SELECT bank_txn_id || '_unmatched', bank_txn_id, bank_date, bank_amount_vnd, NULL, NULL, NULL, 0, 0, 0, 0, 'UNMATCHED'
FROM l WHERE bank_txn_id NOT IN (SELECT bank_txn_id FROM m)
