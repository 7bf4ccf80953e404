-- Readings more than 10 minutes behind the newest earlier event time.
-- DuckDB over the feed tables registered as views under their names.
WITH d AS (
    SELECT DISTINCT reading_id, sensor_id, ts FROM speed_readings WHERE ts IS NOT NULL
), m AS (
    SELECT *, max(ts) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark FROM d
)
SELECT reading_id, sensor_id, ts, high_mark, (epoch_us(high_mark) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM m WHERE ts < high_mark - INTERVAL 10 MINUTE
