WITH l AS (SELECT reg_ans, vl_saldo_final FROM expense_facts
           WHERE length(conta_contabil) = 9 AND data_trimestre = (SELECT max(data_trimestre) FROM expense_facts))
SELECT coalesce(sum(vl_saldo_final), 0) AS total_expenses, count(DISTINCT reg_ans) AS carriers,
       round(coalesce(sum(vl_saldo_final), 0) / greatest(count(DISTINCT reg_ans), 1), 2) AS average_expenses
FROM l
