-- bank categories with share of all rows
SELECT category, count(*) AS txn_count, count(*) / sum(count(*)) OVER () AS share,
       CASE WHEN count(*) / sum(count(*)) OVER () > 0.8 THEN 'FAIL' ELSE 'PASS' END AS status
FROM {{fact_bank_txn}} f GROUP BY category
