WITH y AS (SELECT reg_ans, data_trimestre, sum(vl_saldo_final) AS ytd FROM expense_facts
           WHERE length(conta_contabil) = 9 GROUP BY reg_ans, data_trimestre)
SELECT a.reg_ans, a.data_trimestre, a.ytd,
       CASE WHEN month(a.data_trimestre) = 1 AND day(a.data_trimestre) = 1 THEN a.ytd ELSE a.ytd - p.ytd END
         AS quarter_value
FROM y a LEFT JOIN y p
  ON p.reg_ans = a.reg_ans AND p.data_trimestre = a.data_trimestre - INTERVAL 3 MONTH
 AND year(p.data_trimestre) = year(a.data_trimestre)
