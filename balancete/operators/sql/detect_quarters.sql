WITH f AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM filing_archives)
SELECT path, file_name,
       TRY_CAST(nullif(regexp_extract(path, '(^|/)([0-9]{4})/[^/]*$', 2), '') AS INTEGER) AS year,
       coalesce(TRY_CAST(nullif(regexp_extract(file_name, '(?i)(^|[^0-9])([1-4])[\s_-]?(t[0-9]|t$|t[^0-9A-Za-z_]|tri|º|st|nd|rd|th)', 2), '') AS INTEGER), 0) AS quarter,
       lower(file_name) LIKE '%.zip' AS is_zip
FROM f
