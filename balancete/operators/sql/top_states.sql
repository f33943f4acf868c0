WITH s AS (SELECT d.uf, sum(f.vl_saldo_final) AS total_expenses
           FROM expense_facts f JOIN carrier_dim d ON d.reg_ans = f.reg_ans
           WHERE length(f.conta_contabil) = 9 AND f.data_trimestre = (SELECT max(data_trimestre) FROM expense_facts)
           GROUP BY d.uf)
SELECT row_number() OVER (ORDER BY total_expenses DESC, uf ASC NULLS LAST) AS rank, uf, total_expenses
FROM s ORDER BY total_expenses DESC, uf ASC NULLS LAST LIMIT 5
