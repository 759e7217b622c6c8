-- daily reconciliation status of bank inflows
SELECT bank_date, count(*) AS inflow_count, count(*) FILTER (WHERE match_confidence <> 'UNMATCHED') AS matched_count,
       count(*) FILTER (WHERE match_confidence = 'HIGH') AS high_count,
       count(*) FILTER (WHERE match_confidence = 'MEDIUM') AS medium_count,
       count(*) FILTER (WHERE match_confidence = 'LOW') AS low_count,
       count(*) FILTER (WHERE match_confidence = 'UNMATCHED') AS unmatched_count,
       coalesce(sum(bank_amount_vnd) FILTER (WHERE match_confidence <> 'UNMATCHED'), 0) AS matched_amount_vnd,
       round(100.0 * count(*) FILTER (WHERE match_confidence <> 'UNMATCHED') / count(*), 2) AS match_rate_pct
FROM {{link_bank_payment}} l GROUP BY bank_date
