-- Total, count and mean view seconds per page.
-- DuckDB over the feed tables registered as views under their names.
WITH parsed AS (
    SELECT line_id, ts, line, (CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END) AS f FROM view_lines WHERE line IS NOT NULL
), valid_views AS (
    SELECT line_id, ts, f[1] AS page, (CASE WHEN regexp_full_match(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN (
      CASE WHEN regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '%NaN' THEN 'NaN'::DOUBLE
           WHEN regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '%Infinity' THEN (CASE WHEN regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END)
           WHEN lower(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) LIKE '%x%' THEN (CASE WHEN regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '-%' THEN -1.0 ELSE 1.0 END) * (
                coalesce(try_cast('0x' || nullif(regexp_extract(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[xX]([0-9a-fA-F]*)', 1), '') AS HUGEINT), 0)::DOUBLE
                + coalesce(try_cast('0x' || nullif(regexp_extract(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.([0-9a-fA-F]*)[pP]', 1), '') AS HUGEINT), 0)::DOUBLE
                  / pow(16, length(regexp_extract(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.([0-9a-fA-F]*)[pP]', 1))))
                * pow(2, regexp_extract(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[pP]([+-]?[0-9]+)', 1)::INT)
           ELSE try_cast(regexp_replace(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END) END) AS seconds
    FROM parsed WHERE len(f) = 2 AND (CASE WHEN regexp_full_match(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN (
      CASE WHEN regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '%NaN' THEN 'NaN'::DOUBLE
           WHEN regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '%Infinity' THEN (CASE WHEN regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END)
           WHEN lower(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) LIKE '%x%' THEN (CASE WHEN regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '-%' THEN -1.0 ELSE 1.0 END) * (
                coalesce(try_cast('0x' || nullif(regexp_extract(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[xX]([0-9a-fA-F]*)', 1), '') AS HUGEINT), 0)::DOUBLE
                + coalesce(try_cast('0x' || nullif(regexp_extract(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.([0-9a-fA-F]*)[pP]', 1), '') AS HUGEINT), 0)::DOUBLE
                  / pow(16, length(regexp_extract(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.([0-9a-fA-F]*)[pP]', 1))))
                * pow(2, regexp_extract(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[pP]([+-]?[0-9]+)', 1)::INT)
           ELSE try_cast(regexp_replace(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END) END) IS NOT NULL
)
SELECT page, sum(seconds) AS total, count(*) AS views, sum(seconds) / count(*) AS average FROM valid_views GROUP BY page
