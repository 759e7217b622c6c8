-- one row per booking, signed VND amount with the rate in force on the booking date
WITH b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at) AS rn FROM bank_txns
  ) WHERE rn = 1
), t AS (
  SELECT booking_id AS txn_id,
         CAST(bookg_dt_tm_gmt AT TIME ZONE 'UTC' AS TIMESTAMP) AS txn_ts,
         CAST(bookg_dt_tm_gmt AT TIME ZONE 'UTC' AS DATE) AS txn_date,
         acct_id AS account_id,
         upper(trim(acct_ccy)) AS currency,
         CASE WHEN upper(trim(bookg_cdt_dbt_ind)) IN ('CRDT', 'C') THEN 'in'
              WHEN upper(trim(bookg_cdt_dbt_ind)) IN ('DBIT', 'D') THEN 'out' END AS direction,
         coalesce(bookg_amt, CASE WHEN upper(trim(acct_ccy)) = 'VND' THEN CAST(bookg_amt_nmrc AS DOUBLE)
                                  ELSE bookg_amt_nmrc / 100.0 END) AS amount,
         nullif(trim(ctpty_nm), '') AS counterparty_name
  FROM b
), r AS (
  SELECT upper(trim(currency)) AS currency, effective_date, max(rate_to_vnd) AS rate
  FROM fx_rates WHERE rate_to_vnd IS NOT NULL AND effective_date IS NOT NULL GROUP BY 1, 2
), rated AS (
  SELECT t.*,
         CASE WHEN t.currency = 'VND' THEN 1.0 ELSE
           (SELECT r.rate FROM r WHERE r.currency = t.currency AND r.effective_date <= t.txn_date
            ORDER BY r.effective_date DESC LIMIT 1) END AS rate
  FROM t
)
SELECT txn_id, txn_ts, txn_date, account_id, currency, direction,
       CASE WHEN direction = 'in' THEN abs(amount) * rate
            WHEN direction = 'out' THEN -abs(amount) * rate END AS amount_vnd,
       counterparty_name
FROM rated
