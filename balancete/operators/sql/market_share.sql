WITH latest AS (SELECT * FROM expense_facts
                WHERE length(conta_contabil) = 9 AND data_trimestre = (SELECT max(data_trimestre) FROM expense_facts)),
m AS (SELECT coalesce(sum(vl_saldo_final), 0) AS total FROM latest),
t AS (SELECT l.reg_ans, d.razao_social, sum(l.vl_saldo_final) AS total_expenses
      FROM latest l JOIN carrier_dim d ON d.reg_ans = l.reg_ans GROUP BY l.reg_ans, d.razao_social)
SELECT t.reg_ans, t.razao_social, t.total_expenses,
       CASE WHEN m.total <> 0 THEN CAST(t.total_expenses AS DOUBLE) / CAST(m.total AS DOUBLE) END AS share
FROM t CROSS JOIN m
