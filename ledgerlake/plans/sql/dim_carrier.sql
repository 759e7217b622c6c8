-- carrier dimension with service level and promised days, plus OTHER
WITH t AS (
  SELECT upper(trim(target_code)) AS carrier_code, min(attribute) AS service_level
  FROM code_maps WHERE trim(map_name) = 'carrier' AND target_code IS NOT NULL GROUP BY 1
), a AS (
  SELECT * FROM t UNION ALL SELECT 'OTHER', 'standard' WHERE NOT EXISTS (SELECT 1 FROM t WHERE carrier_code = 'OTHER')
)
SELECT carrier_code, service_level,
       CASE lower(service_level) WHEN 'express' THEN 2 WHEN 'standard' THEN 4 WHEN 'economy' THEN 6 END AS promised_days
FROM a
