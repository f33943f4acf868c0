WITH f AS (
  SELECT source_file, row_in_file, landed_at, data, reg_ans, cd_conta_contabil,
         TRY_CAST(nullif(regexp_extract(source_file, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2), '') AS INTEGER) AS fy,
         TRY_CAST(nullif(regexp_extract(source_file, '(?i)(^|[^0-9])([1-4])[\s_-]?(t[0-9]|t$|t[^0-9A-Za-z_]|tri|º|st|nd|rd|th)', 2), '') AS INTEGER) AS fq
  FROM filing_lines),
p AS (
  SELECT source_file, row_in_file, landed_at,
         regexp_replace(reg_ans, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS carrier_id,
         cd_conta_contabil,
         CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE)
         END AS period,
         CASE WHEN fy IS NOT NULL AND fq IS NOT NULL THEN make_date(fy, fq * 3 - 2, 1) END AS file_period
  FROM f)
SELECT * FROM p WHERE period IS NOT NULL AND file_period IS NOT NULL AND period < file_period
