WITH t AS (SELECT f.reg_ans, d.razao_social, d.uf, sum(f.vl_saldo_final) AS total_expenses
           FROM expense_facts f JOIN carrier_dim d ON d.reg_ans = f.reg_ans
           WHERE length(f.conta_contabil) = 9 AND f.data_trimestre = (SELECT max(data_trimestre) FROM expense_facts)
           GROUP BY f.reg_ans, d.razao_social, d.uf),
r AS (SELECT uf, row_number() OVER (PARTITION BY uf ORDER BY total_expenses DESC, reg_ans) AS rank,
             reg_ans, razao_social, total_expenses FROM t)
SELECT uf, rank, reg_ans, razao_social, total_expenses FROM r WHERE rank <= 3
