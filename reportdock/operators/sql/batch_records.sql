-- Each record of the little-endian batch files, typed, with whether it is sound.
WITH texts AS (
    SELECT batch_id, array_to_string([
        chr(CASE
            WHEN len(unit) = 4 THEN CAST('0x' || unit[3:4] || unit[1:2] AS INTEGER)
            ELSE 65536 + CAST('0x' || unit[3:4] || unit[1:2] AS INTEGER) % 1024 * 1024
                       + CAST('0x' || unit[7:8] || unit[5:6] AS INTEGER) % 1024
        END)
        FOR unit IN regexp_extract_all(hex(content)[5:], '..D[89AB]....|....')
    ], '') AS text
    FROM batch_files
    WHERE regexp_full_match(hex(content), 'FFFE(..[^D].|..D[0-7]|..D[89AB]..D[C-F])*')
), split_lines AS (
    SELECT batch_id, regexp_extract_all(text, '(?:"[^"]*(?:"|$)|[^"\r\n])+') AS lines FROM texts
), split_fields AS (
    SELECT batch_id, record_no, [
        CASE
            WHEN field LIKE '"%' THEN replace(regexp_replace(field[2:], '"?,$', ''), '""', '"')
            ELSE field[:-2]
        END
        FOR field IN regexp_extract_all(line || ',', '(?:"[^"]*(?:"|$)|[^",])*(?:,|$)')
    ] AS fields
    FROM (
        SELECT batch_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
        FROM split_lines
    )
), aligned AS (
    SELECT batch_id, CAST(r.record_no AS INTEGER) AS record_no,
           len(r.fields) = len(h.fields) AS fits,
           [
               nullif(r.fields[list_position([lower(title) FOR title IN h.fields], wanted)], '')
               FOR wanted IN ['contributor', 'analyst', 'date_published', 'snowflake_companyid',
                   'country', 'headline', 'report_type', 'pages', 'versionid', 'path_to_s3']
           ] AS f,
           [regexp_extract(text, '^(-?[0-9]+)(\.0)?$', 1) FOR text IN f] AS numbers
    FROM split_fields r JOIN split_fields h USING (batch_id)
    WHERE r.record_no > 0 AND h.record_no = 0
)
SELECT batch_id, run_id, written_at, record_no,
       f[1] AS contributor,
       f[2] AS analyst,
       TRY_CAST(regexp_extract(f[3], '^\d{4}-\d\d-\d\d$') AS DATE) AS date_published,
       TRY_CAST(numbers[4] AS BIGINT) AS snowflake_companyid,
       f[5] AS country,
       f[6] AS headline,
       f[7] AS report_type,
       TRY_CAST(numbers[8] AS INTEGER) AS pages,
       TRY_CAST(numbers[9] AS BIGINT) AS versionid,
       f[10] AS path_to_s3,
       fits AND country IS NOT NULL AND versionid IS NOT NULL
           AND (f[3] IS NULL OR date_published IS NOT NULL)
           AND (f[4] IS NULL OR snowflake_companyid IS NOT NULL)
           AND (f[8] IS NULL OR pages IS NOT NULL) AS sound
FROM aligned JOIN batch_files USING (batch_id)
