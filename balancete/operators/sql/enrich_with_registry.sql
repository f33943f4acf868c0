WITH m AS (
  SELECT CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE)
         END AS period,
         regexp_replace(reg_ans, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS carrier_id,
         cd_conta_contabil AS account,
         regexp_replace(descricao, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS description,
         CASE WHEN vl_saldo_final IS NULL THEN NULL
              ELSE coalesce(TRY_CAST(replace(replace(vl_saldo_final, '.', ''), ',', '.') AS DECIMAL(18,2)), 0) END AS amount
  FROM filing_lines),
nz AS (SELECT * FROM m WHERE contains(lower(description), lower('Despesas com Eventos / Sinistros'))
                         AND amount IS DISTINCT FROM 0),
c AS (SELECT period, carrier_id, account, CAST(NULL AS VARCHAR) AS tax_id, CAST(NULL AS VARCHAR) AS legal_name,
             CAST(quarter(period) AS INTEGER) AS quarter, CAST(year(period) AS INTEGER) AS year, amount
      FROM (SELECT DISTINCT period, carrier_id, account, amount, description FROM nz) d),
r AS (
  SELECT carrier_id, arg_min(cnpj, file_row) AS tax_id, arg_min(razao_social, file_row) AS legal_name,
         arg_min(modalidade, file_row) AS modality, arg_min(uf, file_row) AS state, min(file_row) AS file_row
  FROM (SELECT regexp_replace(registro_operadora, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS carrier_id, *
        FROM carrier_registry)
  GROUP BY carrier_id),
e0 AS (
  SELECT c.period, c.carrier_id, c.account, c.amount,
         regexp_replace(coalesce(nullif(r.tax_id, ''), c.tax_id), '\.0$', '') AS t,
         coalesce(nullif(r.legal_name, ''), c.legal_name) AS legal_name,
         coalesce(nullif(r.state, ''), 'ND') AS state,
         coalesce(nullif(r.modality, ''), 'DESCONHECIDO') AS modality,
         r.carrier_id IS NULL AS unmatched
  FROM c LEFT JOIN r ON r.carrier_id = c.carrier_id),
e AS (SELECT period, carrier_id, account, amount,
             CASE WHEN length(t) > 0 AND length(t) < 14 THEN lpad(t, 14, '0') ELSE t END AS tax_id,
             legal_name, state, modality, unmatched FROM e0)
SELECT period, carrier_id, account, amount, tax_id, legal_name, state, modality FROM e
