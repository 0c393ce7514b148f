-- One row per card with a layout: duration, travel, imperial weather and flags.
WITH c AS ({{layout_cards}}),
w AS (
    SELECT *, timezone('UTC', try_cast(json_extract_string(j, '$.endDate.iso') AS TIMESTAMPTZ)) AS end_date,
           try_cast(json_extract_string(j, '$.weather.wind.direction') AS DOUBLE) AS wind_deg
    FROM c
)
SELECT scorecard_id, layout_key, start_date, end_date,
       date_diff('minute', date_trunc('minute', start_date), date_trunc('minute', end_date)) AS duration_minutes,
       starting_hole_index + 1 AS starting_hole,
       json_extract_string(j, '$.customName') AS scorecard_name,
       nullif(round(total_distance / 1609, 2), 0) AS miles_travelled,
       nullif(step_count, 0) AS step_count, floors_ascended, floors_descended,
       round((try_cast(json_extract_string(j, '$.weather.temperature') AS DOUBLE) - 273.15) * 1.8 + 32) AS temperature,
       CASE WHEN wind_deg >= 0 AND wind_deg <= 360
            THEN ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][(floor(((wind_deg + 22.5) % 360) / 45))::INTEGER + 1] END AS wind_direction,
       round(try_cast(json_extract_string(j, '$.weather.wind.speed') AS DOUBLE) * 2.23694) AS wind_speed,
       try_cast(json_extract_string(j, '$.weather.humidity') AS DOUBLE) AS humidity_percent,
       try_cast(json_extract_string(j, '$.weather.cloudCoverPercent') AS DOUBLE) AS cloud_cover_percent,
       is_finished, is_deleted,
       coalesce(try_cast(json_extract_string(j, '$.isPublic') AS BOOLEAN), true) AS is_public,
       try_cast(json_extract_string(j, '$.version') AS INTEGER) AS version
FROM w
