WITH s AS (SELECT source_file, row_in_file, landed_at, data, reg_ans, cd_conta_contabil,
                  regexp_replace(descricao, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS descricao,
                  vl_saldo_inicial, vl_saldo_final
           FROM filing_lines)
SELECT * FROM s WHERE contains(lower(descricao), lower('Despesas com Eventos / Sinistros'))
