WITH m AS (
  SELECT *, regexp_replace(descricao, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS description, TRY_CAST(replace(replace(vl_saldo_final, '.', ''), ',', '.') AS DECIMAL(18,2)) AS readable
  FROM filing_lines)
SELECT source_file, row_in_file,
       regexp_replace(reg_ans, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS carrier_id,
       vl_saldo_final,
       CASE WHEN readable IS NULL THEN 'not_a_number' ELSE 'dot_decimal' END AS issue,
       coalesce(readable, 0) AS amount,
       CASE WHEN readable IS NOT NULL THEN TRY_CAST(vl_saldo_final AS DECIMAL(18,2)) END AS plain_amount
FROM m
WHERE contains(lower(description), lower('Despesas com Eventos / Sinistros')) AND vl_saldo_final IS NOT NULL
  AND (readable IS NULL OR (readable <> 0 AND regexp_full_match(vl_saldo_final, '-?[0-9]+\.[0-9]{2}')))
