-- Trimmed-token counts per 30 s window sliding every 5 s.
-- DuckDB over the feed tables registered as views under their names.
WITH lines AS (
    SELECT line_id, ts, (CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS f FROM word_lines WHERE line IS NOT NULL
), raw_tokens AS (
    SELECT line_id, ts, unnest(generate_series(0, len(f) - 1))::INT AS pos, unnest(f) AS word FROM lines
), tokens AS (
    SELECT line_id, ts, pos, regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word FROM raw_tokens
), windows AS (
    SELECT *, make_timestamp((floor(epoch_us(ts) / 5000000)::BIGINT - k) * 5000000) AS window_start
    FROM tokens, range(0, 6) AS r(k) WHERE ts IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, word, count(*) AS count
FROM windows GROUP BY window_start, word
