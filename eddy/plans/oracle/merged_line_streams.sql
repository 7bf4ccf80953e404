-- Every row of word_lines and number_lines tagged by source.
-- DuckDB over the feed tables registered as views under their names.
SELECT 'word_lines' AS source, line_id, ts, line FROM word_lines
UNION ALL SELECT 'number_lines' AS source, line_id, ts, line FROM number_lines
