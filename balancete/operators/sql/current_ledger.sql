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
    AND carrier_id IS NOT NULL AND period IS NOT NULL AND account IS NOT NULL AND amount IS NOT NULL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY carrier_id, period, account, lower(description)
                               ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, row_in_file DESC NULLS LAST,
                                        amount DESC, description DESC) AS age
  FROM kept),
counted AS (
  SELECT carrier_id, period, account, lower(description) AS item, count(DISTINCT landed_at) AS versions
  FROM kept GROUP BY ALL)
SELECT o.carrier_id, o.period, o.account, o.description, o.amount, o.landed_at, o.source_file, c.versions
FROM ordered o
JOIN counted c ON c.carrier_id = o.carrier_id AND c.period = o.period AND c.account = o.account AND c.item = lower(o.description)
WHERE o.age = 1 AND o.amount <> 0
