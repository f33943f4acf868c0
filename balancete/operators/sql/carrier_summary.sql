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
             legal_name, state, modality, unmatched FROM e0),
v AS (
  SELECT period, carrier_id, account, amount, tax_id, legal_name, state, modality, unmatched,
         (CASE WHEN coalesce((SELECT CASE WHEN length(p) <> 14 OR regexp_full_match(p, '0{14}|1{14}|2{14}|3{14}|4{14}|5{14}|6{14}|7{14}|8{14}|9{14}') THEN false
        ELSE (CASE WHEN s1 % 11 < 2 THEN 0 ELSE 11 - s1 % 11 END) = CAST(substr(p, 13, 1) AS INTEGER)
         AND (CASE WHEN s2 % 11 < 2 THEN 0 ELSE 11 - s2 % 11 END) = CAST(substr(p, 14, 1) AS INTEGER) END
 FROM (SELECT p,
              CASE WHEN length(p) = 14 THEN list_sum(list_transform(range(1, 13), lambda i: CAST(substr(p, i, 1) AS INTEGER) * [5,4,3,2,9,8,7,6,5,4,3,2][i])) END AS s1,
              CASE WHEN length(p) = 14 THEN list_sum(list_transform(range(1, 14), lambda i: CAST(substr(p, i, 1) AS INTEGER) * [6,5,4,3,2,9,8,7,6,5,4,3,2][i])) END AS s2
       FROM (SELECT CASE WHEN length(dg) BETWEEN 10 AND 13 THEN lpad(dg, 14, '0') ELSE dg END AS p
             FROM (SELECT regexp_replace(coalesce(tax_id, ''), '[^0-9]', '', 'g') AS dg)))), false) THEN '' ELSE 'Invalid CNPJ; ' END) ||
         (CASE WHEN legal_name IS NULL OR legal_name = '' THEN 'Missing Razao Social; ' ELSE '' END) ||
         (CASE WHEN amount IS NULL OR amount <= 0 THEN 'Non-Positive Value; ' ELSE '' END) AS validation_errors
  FROM e),
k AS (SELECT * FROM v WHERE validation_errors = '' AND carrier_id IS NOT NULL AND legal_name IS NOT NULL AND state IS NOT NULL AND modality IS NOT NULL),
s AS (SELECT carrier_id, legal_name, state, modality,
             sum(amount) FILTER (WHERE period = (SELECT max(period) FROM v WHERE validation_errors = '')) AS total,
             coalesce(stddev_samp(CAST(amount AS DOUBLE)) FILTER (WHERE period = (SELECT max(period) FROM v WHERE validation_errors = '')), 0) AS std_dev,
             count(DISTINCT date_trunc('quarter', period)) AS active_quarters,
             count(*) FILTER (WHERE period = (SELECT max(period) FROM v WHERE validation_errors = '')) AS n_latest
      FROM k GROUP BY carrier_id, legal_name, state, modality)
SELECT carrier_id, legal_name, state, modality, total, std_dev, active_quarters, round(total / active_quarters, 2) AS avg_per_quarter FROM s WHERE n_latest > 0
