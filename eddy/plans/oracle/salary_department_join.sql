-- Salary and department rows of one name in the same 30 s window.
-- DuckDB over the feed tables registered as views under their names.
WITH src AS (
    SELECT 'salary' AS source, ts, (CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS f FROM salary_lines WHERE line IS NOT NULL AND ts IS NOT NULL
    UNION ALL SELECT 'dept' AS source, ts, (CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS f FROM dept_lines WHERE line IS NOT NULL AND ts IS NOT NULL
), v AS (
    SELECT source, f[1] AS name, f[2] AS detail, make_timestamp(floor(epoch_us(ts) / 30000000)::BIGINT * 30000000) AS window_start
    FROM src WHERE len(f) >= 2
)
SELECT s.window_start, s.window_start + INTERVAL 30 SECOND AS window_end, s.name, s.detail AS salary, d.detail AS dept
FROM v s JOIN v d ON s.name = d.name AND s.window_start = d.window_start
WHERE s.source = 'salary' AND d.source = 'dept'
