WITH m AS (
  SELECT CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE)
         END AS period,
         regexp_replace(reg_ans, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS carrier_id,
         cd_conta_contabil AS account,
         regexp_replace(descricao, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS description,
         TRY_CAST(replace(replace(vl_saldo_final, '.', ''), ',', '.') AS DECIMAL(18,2)) AS amount,
         landed_at, source_file, row_in_file
  FROM filing_lines),
kept AS (
  SELECT * FROM m
  WHERE contains(lower(description), lower('Despesas com Eventos / Sinistros'))
    AND carrier_id IS NOT NULL AND period IS NOT NULL AND account IS NOT NULL AND amount IS NOT NULL AND length(account) = 9),
quarters AS (
  SELECT CAST(unnest(generate_series(min(date_trunc('quarter', landed_at)), max(date_trunc('quarter', landed_at)), INTERVAL 3 MONTHS)) AS DATE) AS known_at
  FROM kept),
known AS (
  SELECT k.period, q.known_at, k.amount,
         row_number() OVER (PARTITION BY q.known_at, carrier_id, k.period, account, lower(description)
                            ORDER BY landed_at DESC, source_file DESC, row_in_file DESC) AS age
  FROM kept k JOIN quarters q ON k.landed_at < q.known_at + INTERVAL 3 MONTHS),
totals AS (
  SELECT period, known_at, count(*) AS items, CAST(sum(amount) AS DECIMAL(28,2)) AS total
  FROM known WHERE age = 1 GROUP BY ALL)
SELECT period, known_at, items, total, total - lag(total) OVER (PARTITION BY period ORDER BY known_at) AS change
FROM totals
