-- Salary and department lines parsed as name detail.
-- DuckDB over the feed tables registered as views under their names.
WITH src AS (
    SELECT 'salary' AS source, line_id, ts, line FROM salary_lines
    UNION ALL SELECT 'dept' AS source, line_id, ts, line FROM dept_lines
), p AS (SELECT source, line_id, ts, (CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS f FROM src),
q AS (SELECT *, coalesce(len(f) >= 2, false) AS valid FROM p)
SELECT source, line_id, ts, valid, CASE WHEN valid THEN f[1] END AS name, CASE WHEN valid THEN f[2] END AS detail FROM q
