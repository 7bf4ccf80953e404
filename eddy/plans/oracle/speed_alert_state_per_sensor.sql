-- Final per-sensor alert state: readings, breaches, open segment count and mean.
-- DuckDB over the feed tables registered as views under their names.
WITH readings AS (
    SELECT reading_id, sensor_id, ts, (CASE WHEN regexp_full_match(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN (
      CASE WHEN regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '%NaN' THEN 'NaN'::DOUBLE
           WHEN regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '%Infinity' THEN (CASE WHEN regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END)
           WHEN lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) LIKE '%x%' THEN (CASE WHEN regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '-%' THEN -1.0 ELSE 1.0 END) * (
                coalesce(try_cast('0x' || nullif(regexp_extract(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[xX]([0-9a-fA-F]*)', 1), '') AS HUGEINT), 0)::DOUBLE
                + coalesce(try_cast('0x' || nullif(regexp_extract(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.([0-9a-fA-F]*)[pP]', 1), '') AS HUGEINT), 0)::DOUBLE
                  / pow(16, length(regexp_extract(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.([0-9a-fA-F]*)[pP]', 1))))
                * pow(2, regexp_extract(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[pP]([+-]?[0-9]+)', 1)::INT)
           ELSE try_cast(regexp_replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END) END) AS speed FROM speed_readings
), valid AS (SELECT * FROM readings WHERE speed IS NOT NULL), d AS (
    SELECT DISTINCT reading_id, sensor_id, speed FROM valid WHERE sensor_id IS NOT NULL
), s AS (
    SELECT *, (speed >= 65 AND NOT isnan(speed))::INT AS brk,
        sum((speed >= 65 AND NOT isnan(speed))::INT) OVER (PARTITION BY sensor_id ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
    FROM d
), t AS (SELECT *, max(seg) OVER (PARTITION BY sensor_id) AS last_seg FROM s)
SELECT sensor_id, count(*) AS readings, sum(brk)::BIGINT AS breaches,
    count(*) FILTER (WHERE seg = last_seg) AS open_count,
    sum(speed) FILTER (WHERE seg = last_seg) / count(*) FILTER (WHERE seg = last_seg) AS open_avg
FROM t GROUP BY sensor_id
