SELECT d.uf, f.data_trimestre, sum(f.vl_saldo_final) AS total_expenses, count(DISTINCT f.reg_ans) AS carriers
FROM expense_facts f JOIN carrier_dim d ON d.reg_ans = f.reg_ans
WHERE length(f.conta_contabil) = 9
GROUP BY d.uf, f.data_trimestre
