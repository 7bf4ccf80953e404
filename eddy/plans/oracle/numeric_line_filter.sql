-- Lines of number_lines that are Java numbers, unchanged.
-- DuckDB over the feed tables registered as views under their names.
SELECT line_id, line FROM number_lines WHERE (CASE WHEN regexp_full_match(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN (
      CASE WHEN regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '%NaN' THEN 'NaN'::DOUBLE
           WHEN regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '%Infinity' THEN (CASE WHEN regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END)
           WHEN lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) LIKE '%x%' THEN (CASE WHEN regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '-%' THEN -1.0 ELSE 1.0 END) * (
                coalesce(try_cast('0x' || nullif(regexp_extract(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[xX]([0-9a-fA-F]*)', 1), '') AS HUGEINT), 0)::DOUBLE
                + coalesce(try_cast('0x' || nullif(regexp_extract(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.([0-9a-fA-F]*)[pP]', 1), '') AS HUGEINT), 0)::DOUBLE
                  / pow(16, length(regexp_extract(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.([0-9a-fA-F]*)[pP]', 1))))
                * pow(2, regexp_extract(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[pP]([+-]?[0-9]+)', 1)::INT)
           ELSE try_cast(regexp_replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END) END) IS NOT NULL
