WITH y AS (SELECT reg_ans, conta_contabil, data_trimestre, sum(vl_saldo_final) AS ytd FROM expense_facts
           WHERE length(conta_contabil) = 9 GROUP BY reg_ans, conta_contabil, data_trimestre)
SELECT a.reg_ans, a.conta_contabil, a.data_trimestre, p.ytd AS previous_ytd, a.ytd
FROM y a JOIN y p
  ON p.reg_ans = a.reg_ans AND p.conta_contabil = a.conta_contabil
 AND p.data_trimestre = a.data_trimestre - INTERVAL 3 MONTH AND year(p.data_trimestre) = year(a.data_trimestre)
WHERE a.ytd < p.ytd
