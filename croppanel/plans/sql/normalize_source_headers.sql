-- Header text without bracketed units, trimmed, lower-cased, spaces as '_'.
SELECT
    source_file,
    position,
    header,
    replace(lower(regexp_replace(regexp_replace(header, '(?s)[ \t\n\x0B\f\r]*\(.*\)', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')), ' ', '_') AS normalized
FROM source_headers
