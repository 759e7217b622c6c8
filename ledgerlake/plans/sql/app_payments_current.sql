-- newest version of each application payment, kept when its amount is positive
SELECT id, org_id, account_id, transaction_date, amount, lower(trim(payment_method)) AS method, reference_code,
       CAST(updated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY updated_at DESC, amount DESC NULLS LAST, (org_id IS NOT NULL) DESC) AS rn
  FROM app_payments
) WHERE rn = 1 AND amount > 0
