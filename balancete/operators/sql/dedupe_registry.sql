WITH r AS (
  SELECT carrier_id, arg_min(cnpj, file_row) AS tax_id, arg_min(razao_social, file_row) AS legal_name,
         arg_min(modalidade, file_row) AS modality, arg_min(uf, file_row) AS state, min(file_row) AS file_row
  FROM (SELECT regexp_replace(registro_operadora, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS carrier_id, *
        FROM carrier_registry)
  GROUP BY carrier_id)
SELECT carrier_id, tax_id, legal_name, modality, state, file_row FROM r
