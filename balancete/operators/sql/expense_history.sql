WITH t AS (SELECT f.reg_ans, sum(f.vl_saldo_final) AS total
           FROM expense_facts f JOIN carrier_dim d ON d.reg_ans = f.reg_ans
           WHERE length(f.conta_contabil) = 9 AND f.data_trimestre = (SELECT max(data_trimestre) FROM expense_facts)
           GROUP BY f.reg_ans),
leader AS (SELECT d.cnpj FROM t JOIN carrier_dim d ON d.reg_ans = t.reg_ans ORDER BY t.total DESC, t.reg_ans LIMIT 1),
c AS (SELECT min(d.reg_ans) AS reg_ans FROM carrier_dim d JOIN leader ON d.cnpj = leader.cnpj)
SELECT f.id, f.data_trimestre, f.conta_contabil, f.vl_saldo_final
FROM expense_facts f JOIN c ON f.reg_ans = c.reg_ans
ORDER BY f.data_trimestre DESC, f.id
