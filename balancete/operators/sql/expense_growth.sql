WITH b AS (SELECT min(data_trimestre) AS f, max(data_trimestre) AS l FROM expense_facts WHERE length(conta_contabil) = 9),
y AS (SELECT reg_ans, data_trimestre, sum(vl_saldo_final) AS ytd FROM expense_facts
      WHERE length(conta_contabil) = 9 GROUP BY reg_ans, data_trimestre),
p AS (SELECT y.reg_ans, d.razao_social,
             max(CASE WHEN y.data_trimestre = b.f THEN ytd END) AS q1,
             max(CASE WHEN y.data_trimestre <> b.f AND y.data_trimestre <> b.l THEN ytd END) AS q2,
             max(CASE WHEN y.data_trimestre = b.l THEN ytd END) AS q3
      FROM y JOIN carrier_dim d ON d.reg_ans = y.reg_ans CROSS JOIN b GROUP BY y.reg_ans, d.razao_social)
SELECT reg_ans, razao_social, q1 AS first_q_val, q3 - q2 AS last_q_val,
       round(((q3 - q2) - q1) * 100 / q1, 6) AS growth_pct
FROM p WHERE q1 > 0 AND q2 IS NOT NULL AND q3 IS NOT NULL
