WITH r AS (
  SELECT carrier_id, arg_min(cnpj, file_row) AS tax_id, arg_min(razao_social, file_row) AS legal_name,
         arg_min(modalidade, file_row) AS modality, arg_min(uf, file_row) AS state, min(file_row) AS file_row
  FROM (SELECT regexp_replace(registro_operadora, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS carrier_id, *
        FROM carrier_registry)
  GROUP BY carrier_id),
n AS (SELECT carrier_id AS reg_ans, nullif(CASE WHEN length(t) > 0 AND length(t) < 14 THEN lpad(t, 14, '0') ELSE t END, '') AS cnpj,
             nullif(legal_name, '') AS razao_social, nullif(state, '') AS uf, nullif(modality, '') AS modalidade
      FROM (SELECT *, regexp_replace(tax_id, '\.0$', '') AS t FROM r))
SELECT reg_ans, cnpj, razao_social, uf, modalidade FROM carrier_dim
UNION ALL
SELECT * FROM n WHERE NOT EXISTS (SELECT 1 FROM carrier_dim d WHERE d.reg_ans = n.reg_ans)
