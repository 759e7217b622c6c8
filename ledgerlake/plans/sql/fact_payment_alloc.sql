-- payment fact with allocation roll-up
WITH p AS {{app_payments_current}}, a AS {{allocations_current}},
r AS (SELECT payment_id, sum(allocated_amount) AS allocated, count(*) AS n FROM a WHERE target <> 'invalid' GROUP BY 1)
SELECT p.id, p.org_id, p.amount, coalesce(r.allocated, 0) AS allocated, p.amount - coalesce(r.allocated, 0) AS unallocated,
       round(CAST(coalesce(r.allocated, 0) AS DOUBLE) / CAST(p.amount AS DOUBLE), 4) AS allocation_rate,
       coalesce(r.n, 0) AS allocation_count, coalesce(r.allocated, 0) > p.amount AS is_over_allocated
FROM p LEFT JOIN r ON r.payment_id = p.id
