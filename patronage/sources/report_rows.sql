-- Every data row of the delivered report files with its first failing check (NULL if valid)
-- and its typed values, as parse_report_rows. Fields are found by a regular expression that
-- keeps quoted commas; a leading comma is added so that every field follows one.
WITH bodies AS (
    SELECT file_name, delivered_at,
           string_split(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END, chr(10)) AS ls
    FROM report_files
),
lines AS (
    SELECT file_name, delivered_at, line_number, regexp_replace(raw, '\r$', '') AS raw, n
    FROM (
        SELECT file_name, delivered_at, unnest(ls) AS raw, unnest(range(1, len(ls) + 1)) AS line_number, len(ls) AS n
        FROM bodies
    )
    WHERE line_number >= 2 AND NOT (line_number = n AND raw = '')
),
fields AS (
    SELECT *, list_transform(
               regexp_extract_all(',' || raw, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                         THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
    FROM lines
),
checked AS (
    SELECT *,
        CASE
            WHEN len(f) <> 18 THEN 'field_count'
            WHEN f[1] = '' OR f[2] = '' THEN 'blank_label'
            WHEN NOT (regexp_full_match(f[3], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') AND regexp_full_match(f[4], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}'))
                 OR try_strptime(split_part(f[3], '/', 1) || '/' || split_part(f[3], '/', 2) || '/20' || split_part(f[3], '/', 3), '%m/%d/%Y') IS NULL
                 OR try_strptime(split_part(f[4], '/', 1) || '/' || split_part(f[4], '/', 2) || '/20' || split_part(f[4], '/', 3), '%m/%d/%Y') IS NULL
                THEN 'bad_date'
            WHEN NOT list_bool_and(list_transform([5, 6, 7, 8, 12, 14, 15, 16, 17, 18], lambda i: regexp_full_match(f[i], '[0-9]+') AND TRY_CAST(f[i] AS BIGINT) IS NOT NULL))
                 OR NOT list_bool_and(list_transform([9, 10, 11], lambda i: f[i] = '' OR (regexp_full_match(f[i], '[0-9]+') AND TRY_CAST(f[i] AS BIGINT) IS NOT NULL)))
                THEN 'bad_count'
            WHEN NOT (regexp_full_match(f[13], '[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(f[13] AS DECIMAL(18, 2)) IS NOT NULL) THEN 'bad_demand'
        END AS reason
    FROM fields
)
SELECT file_name, delivered_at, CAST(line_number AS INTEGER) AS line_number, raw, reason,
       f[1] AS category, f[2] AS segment,
       CAST(try_strptime(split_part(f[3], '/', 1) || '/' || split_part(f[3], '/', 2) || '/20' || split_part(f[3], '/', 3), '%m/%d/%Y') AS DATE) AS period_start,
       CAST(try_strptime(split_part(f[4], '/', 1) || '/' || split_part(f[4], '/', 2) || '/20' || split_part(f[4], '/', 3), '%m/%d/%Y') AS DATE) AS period_end,
       TRY_CAST(f[5] AS BIGINT) AS customers, TRY_CAST(f[6] AS BIGINT) AS single_buyers, TRY_CAST(f[7] AS BIGINT) AS multi_buyers,
       TRY_CAST(f[8] AS BIGINT) AS acquired, TRY_CAST(NULLIF(f[9], '') AS BIGINT) AS retained_13_24,
       TRY_CAST(NULLIF(f[10], '') AS BIGINT) AS retained_25_36, TRY_CAST(NULLIF(f[11], '') AS BIGINT) AS retained_37_plus,
       TRY_CAST(f[12] AS BIGINT) AS orders, TRY_CAST(f[13] AS DECIMAL(18, 2)) AS demand, TRY_CAST(f[14] AS BIGINT) AS units,
       TRY_CAST(f[15] AS BIGINT) AS aov_band_1, TRY_CAST(f[16] AS BIGINT) AS aov_band_2, TRY_CAST(f[17] AS BIGINT) AS aov_band_3,
       TRY_CAST(f[18] AS BIGINT) AS aov_band_4
FROM checked
