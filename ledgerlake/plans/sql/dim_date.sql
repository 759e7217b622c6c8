-- calendar 2023-01-01 .. 2024-12-31 with ISO attributes and seed holidays
WITH d AS (SELECT CAST(x AS DATE) AS date FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(x)),
h AS (
  SELECT CAST(try_strptime(trim(source_code), '%Y-%m-%d') AS DATE) AS date, min(target_code) AS holiday_name
  FROM code_maps WHERE trim(map_name) = 'holiday' GROUP BY 1
)
SELECT CAST(strftime(d.date, '%Y%m%d') AS INTEGER) AS date_key, d.date, year(d.date) AS year, quarter(d.date) AS quarter,
       month(d.date) AS month, day(d.date) AS day, isodow(d.date) AS iso_weekday, weekofyear(d.date) AS iso_week,
       dayofyear(d.date) AS day_of_year, isodow(d.date) >= 6 AS is_weekend, last_day(d.date) = d.date AS is_month_end,
       h.holiday_name IS NOT NULL AS is_holiday, h.holiday_name
FROM d LEFT JOIN h USING (date)
