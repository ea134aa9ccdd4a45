"""DuckDB reference queries for the forecast features and the baseline forecast."""

from hoistway.plans.shared_sql import (
    DAILY_TRIPS,
    DAY,
    KNOWN_WEATHER,
    NOW,
    round_six_decimals,
)

_SERIES = f"""
SELECT * FROM (
    SELECT elevator_id, station_id, {DAY} AS day, count(*) AS trips
    FROM elevator_events JOIN elevators USING (elevator_id)
    WHERE ts >= {NOW} - INTERVAL 8760 HOURS AND ts < {NOW} GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY elevator_id) >= 21
"""

FORECAST_FEATURES = f"""
SELECT elevator_id, day, trips, (isodow(day) - 1)::INT AS day_of_week, (isodow(day) > 5)::INT AS is_weekend,
       month(day)::INT AS month, week(day)::INT AS week_of_year, dayofyear(day)::INT AS day_of_year,
       lag(trips, 7) OVER in_order AS lag_7, lag(trips, 14) OVER in_order AS lag_14,
       if(count(*) OVER recent >= 3, avg(trips) OVER recent, NULL) AS rolling_7_mean,
       if(count(*) OVER recent >= 3, stddev_samp(trips) OVER recent, 1) AS rolling_7_std
FROM ({_SERIES})
WINDOW in_order AS (PARTITION BY elevator_id ORDER BY day),
       recent AS (in_order ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

FORECAST_WEATHER_FEATURES = f"""
WITH series AS ({_SERIES}), known AS ({KNOWN_WEATHER}),
covered AS (
    SELECT DISTINCT elevator_id
    FROM (SELECT elevator_id, station_id, min(day) AS first_day FROM series GROUP BY ALL) JOIN known USING (station_id)
    WHERE day >= first_day
), filled AS (
    SELECT elevator_id, day, elevator_id IN (SELECT * FROM covered) AS has_weather,
           coalesce(temperature_avg, avg(temperature_avg) OVER earlier, 10) AS temperature,
           coalesce(precipitation, 0) AS rain
    FROM series LEFT JOIN known USING (station_id, day)
    WINDOW earlier AS (PARTITION BY elevator_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT elevator_id, day, has_weather, if(has_weather, {round_six_decimals("temperature")}, NULL) AS temperature_avg,
       if(has_weather, {round_six_decimals("rain")}, NULL) AS precipitation
FROM filled
"""

RECURSIVE_BASELINE_FORECAST = f"""
WITH RECURSIVE steps AS (
    SELECT elevator_id, 0 AS step, list(day ORDER BY day) AS days, list(trips::DOUBLE ORDER BY day) AS history,
           0::DOUBLE AS lag_7, 0::DOUBLE AS lag_14, 0::DOUBLE AS mean, 0::DOUBLE AS spread
    FROM ({_SERIES}) GROUP BY elevator_id
    UNION ALL
    SELECT elevator_id, step + 1, list_append(days, target), list_append(history, week / 2 + fortnight / 4 + level / 4),
           week, fortnight, level, deviation
    FROM (
        SELECT elevator_id, step, days, history, days[-1] + 1 AS target,
               coalesce(history[list_position(days, target - 7)], 0) AS week,
               coalesce(history[list_position(days, target - 14)], 0) AS fortnight,
               list_avg(history[-7:]) AS level, list_stddev_samp(history[-7:]) AS deviation
        FROM steps WHERE step < 14
    )
)
SELECT elevator_id, days[-1] AS day, step, lag_7, lag_14, mean AS rolling_7_mean, spread AS rolling_7_std,
       history[-1] AS yhat, greatest(history[-1] - spread, 0) AS yhat_lower, history[-1] + spread AS yhat_upper
FROM steps WHERE step > 0
"""

SCORE_STORED_FORECASTS = f"""
SELECT model, (day - forecast_date)::INT AS lead_days, count(*) AS scored_rows,
       count(DISTINCT elevator_name) AS lift_count,
       avg(abs(trips - greatest(yhat, 0))) AS mae, sqrt(avg((trips - greatest(yhat, 0)) ** 2)) AS rmse,
       100 * avg(abs(trips - greatest(yhat, 0)) / trips) AS mape,
       100 * avg((trips BETWEEN greatest(yhat_lower, 0) AND greatest(yhat_upper, 0))::INT) AS coverage
FROM (SELECT *, {DAY} AS day FROM elevator_forecast) JOIN ({DAILY_TRIPS}) USING (elevator_name, day)
WHERE day < DATE '2025-04-04' AND day >= forecast_date
GROUP BY ALL
"""
