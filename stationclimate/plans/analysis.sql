-- The standard analyses as plain SQL. The first two parts prepare them: all
-- monthly readings with their calendar, joined and stored once for every
-- analysis, and a function for means of exact totals, rounded half away from
-- zero to one decimal. Measurements pack so well in files that their size there
-- says little about memory, so their join is never a broadcast.

-- store: monthly_readings
SELECT /*+ MERGE(weather_metrics) */ * EXCEPT (date_id, metric_id)
FROM date_time JOIN (observations JOIN weather_metrics USING (metric_id)) USING (date_id);

-- prepare
CREATE OR REPLACE TEMPORARY FUNCTION one_decimal(total DECIMAL(38, 6), parts BIGINT) RETURNS DOUBLE
RETURN round(CAST(total * 10 AS DOUBLE) / nullif(parts, 0)) / 10 + 0.0D;

-- name: avg_temp_by_month
SELECT month,
       one_decimal(sum(CAST(tmax_c AS DECIMAL(26, 6))), count(tmax_c)) AS avg_tmax_c,
       one_decimal(sum(CAST(tmin_c AS DECIMAL(26, 6))), count(tmin_c)) AS avg_tmin_c
FROM monthly_readings GROUP BY month;

-- name: decade_trends
SELECT year - pmod(year, 10) AS decade,
       one_decimal(sum(CAST(tmax_c AS DECIMAL(26, 6))), count(tmax_c)) AS avg_tmax_c,
       one_decimal(sum(CAST(tmin_c AS DECIMAL(26, 6))), count(tmin_c)) AS avg_tmin_c,
       one_decimal(sum(CAST(rain_mm AS DECIMAL(26, 6))), count(rain_mm)) AS avg_rain_mm
FROM monthly_readings GROUP BY ALL;

-- name: rainfall_by_season
FROM monthly_readings
|> AGGREGATE sum(CAST(rain_mm AS DECIMAL(26, 6))) AS fallen, count(rain_mm) AS months GROUP BY season
|> SELECT season, one_decimal(fallen, 1) AS total_rain_mm_all_years, one_decimal(fallen, months) AS avg_rain_mm_per_month;

-- name: sunny_vs_cloudy
WITH tallies AS (
  SELECT month, CAST(sun_hours AS DECIMAL(26, 6)) AS hours, count(*) AS times
  FROM monthly_readings WHERE sun_hours IS NOT NULL GROUP BY ALL
), placed AS (
  SELECT times, hours * sum(times) OVER same_month >= sum(hours * times) OVER same_month AS sunny
  FROM tallies WINDOW same_month AS (PARTITION BY month)
)
SELECT if(sunny, 'Sunnier than average', 'Cloudier than average') AS classification, sum(times) AS n_months
FROM placed GROUP BY sunny;

-- name: frostiest_months
FROM monthly_readings
|> WHERE air_frost_days IS NOT NULL
|> ORDER BY air_frost_days DESC, year, month, observation_id
|> LIMIT 10
|> SELECT year, month, air_frost_days;

-- name: hottest_months
FROM monthly_readings
|> WHERE tmax_c IS NOT NULL
|> ORDER BY tmax_c DESC, year, month, observation_id
|> LIMIT 10
|> SELECT year, month, tmax_c;
