-- one lookup row per (map, lower-cased trimmed source code); smallest target, then attribute
SELECT map_name, code, target_code, attribute
FROM (
  SELECT trim(map_name) AS map_name, lower(trim(source_code)) AS code, target_code, attribute,
         row_number() OVER (PARTITION BY trim(map_name), lower(trim(source_code))
                            ORDER BY target_code, attribute NULLS FIRST) AS rn
  FROM code_maps
  WHERE target_code IS NOT NULL AND source_code IS NOT NULL
) WHERE rn = 1
