SELECT d.modalidade, sum(f.vl_saldo_final) AS total_expenses, count(DISTINCT f.reg_ans) AS carriers
FROM expense_facts f JOIN carrier_dim d ON d.reg_ans = f.reg_ans
WHERE length(f.conta_contabil) = 9 AND f.data_trimestre = (SELECT max(data_trimestre) FROM expense_facts)
GROUP BY d.modalidade
