-- bank fact with inflow/outflow split, large flag and keyword category
WITH s AS {{stg_bank_txns}}
SELECT txn_id, txn_date, CAST(strftime(txn_date, '%Y%m%d') AS INTEGER) AS date_key, direction = 'in' AS is_inflow,
       CASE WHEN direction = 'in' THEN abs(amount_vnd) ELSE 0.0 END AS inflow_vnd,
       CASE WHEN direction = 'out' THEN abs(amount_vnd) ELSE 0.0 END AS outflow_vnd,
       amount_vnd, abs(amount_vnd) > 100000000 AS is_large,
       CASE
         WHEN direction IS NULL THEN 'UNCLASSIFIED'
         WHEN direction = 'in' AND regexp_matches(coalesce(lower(counterparty_name), ''),
              'customer|khach|kh |doanh thu|ban hang|thu tien|thanh toan|cong ty|payment|invoice') THEN 'RECEIVABLE'
         WHEN direction = 'in' THEN 'OTHER_INCOME'
         WHEN regexp_matches(coalesce(lower(counterparty_name), ''),
              'supplier|nha cung|ncc|mua hang|nguyen lieu|vat tu|vendor|purchase') THEN 'PAYABLE'
         WHEN regexp_matches(coalesce(lower(counterparty_name), ''), 'salary|luong|thuong|nhan vien|payroll|wage') THEN 'PAYROLL'
         WHEN regexp_matches(coalesce(lower(counterparty_name), ''), 'dien|nuoc|thue mat bang|rent|utility') THEN 'UTILITIES_RENT'
         WHEN regexp_matches(coalesce(lower(counterparty_name), ''), 'thue|tax|bao hiem|bhxh') THEN 'TAX_INSURANCE'
         ELSE 'OTHER_EXPENSE'
       END AS category,
       counterparty_name
FROM s
