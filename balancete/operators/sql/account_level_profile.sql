SELECT CAST(length(conta_contabil) AS INTEGER) AS account_level, count(*) AS row_count,
       sum(vl_saldo_final) AS total_value
FROM expense_facts GROUP BY length(conta_contabil) ORDER BY account_level
