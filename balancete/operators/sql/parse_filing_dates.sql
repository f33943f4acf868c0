WITH p AS (
  SELECT source_file, row_in_file,
         CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE)
         END AS period
  FROM filing_lines)
SELECT source_file, row_in_file, period, CAST(year(period) AS INTEGER) AS year, CAST(quarter(period) AS INTEGER) AS quarter,
       CAST(year(period) AS VARCHAR) || 'Q' || CAST(quarter(period) AS VARCHAR) AS label
FROM p
