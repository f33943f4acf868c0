SELECT d.uf, round(sum(f.vl_saldo_final) / count(DISTINCT f.reg_ans), 6) AS avg_per_carrier
FROM expense_facts f JOIN carrier_dim d ON d.reg_ans = f.reg_ans
WHERE length(f.conta_contabil) = 9 AND f.data_trimestre = (SELECT max(data_trimestre) FROM expense_facts)
GROUP BY d.uf
