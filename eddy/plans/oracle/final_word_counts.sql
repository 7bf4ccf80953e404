-- Total tokens per word.
-- DuckDB over the feed tables registered as views under their names.
WITH lines AS (
    SELECT line_id, ts, (CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS f FROM word_lines WHERE line IS NOT NULL
), raw_tokens AS (
    SELECT line_id, ts, unnest(generate_series(0, len(f) - 1))::INT AS pos, unnest(f) AS word FROM lines
), tokens AS (
    SELECT line_id, ts, pos, word AS word FROM raw_tokens
) SELECT word, count(*) AS count FROM tokens GROUP BY word
