-- per-day profile of absolute bank amounts with the exact continuous 95th percentile
SELECT txn_date, count(*) AS txn_count, sum(abs(amount_vnd)) AS total_abs_vnd, avg(abs(amount_vnd)) AS mean_abs_vnd,
       max(abs(amount_vnd)) AS max_abs_vnd, quantile_cont(abs(amount_vnd), 0.95) AS p95_abs_vnd
FROM {{fact_bank_txn}} f WHERE txn_date IS NOT NULL AND amount_vnd IS NOT NULL
GROUP BY txn_date
