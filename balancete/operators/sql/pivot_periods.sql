WITH b AS (SELECT min(data_trimestre) AS f, max(data_trimestre) AS l FROM expense_facts WHERE length(conta_contabil) = 9),
y AS (SELECT reg_ans, data_trimestre, sum(vl_saldo_final) AS ytd FROM expense_facts
      WHERE length(conta_contabil) = 9 GROUP BY reg_ans, data_trimestre)
SELECT y.reg_ans, d.razao_social,
       max(CASE WHEN y.data_trimestre = b.f THEN ytd END) AS q1_ytd,
       max(CASE WHEN y.data_trimestre <> b.f AND y.data_trimestre <> b.l THEN ytd END) AS q2_ytd,
       max(CASE WHEN y.data_trimestre = b.l THEN ytd END) AS q3_ytd
FROM y JOIN carrier_dim d ON d.reg_ans = y.reg_ans CROSS JOIN b
GROUP BY y.reg_ans, d.razao_social
