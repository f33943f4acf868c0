SELECT 'all' AS scope, count(DISTINCT reg_ans) AS carriers, count(DISTINCT data_trimestre) AS periods,
       sum(vl_saldo_final) AS total_value, min(vl_saldo_final) AS min_value, max(vl_saldo_final) AS max_value
FROM expense_facts
UNION ALL
SELECT 'leaf', count(DISTINCT reg_ans), count(DISTINCT data_trimestre), sum(vl_saldo_final),
       min(vl_saldo_final), max(vl_saldo_final)
FROM expense_facts WHERE length(conta_contabil) = 9
