WITH y AS (SELECT reg_ans, data_trimestre, sum(vl_saldo_final) AS ytd FROM expense_facts
           WHERE length(conta_contabil) = 9 GROUP BY reg_ans, data_trimestre),
m AS (SELECT data_trimestre, sum(ytd) AS s, count(*) AS n FROM y GROUP BY data_trimestre)
SELECT y.reg_ans, d.razao_social, count(*) FILTER (WHERE y.ytd * m.n > m.s) AS quarters_above_avg
FROM y JOIN m ON m.data_trimestre = y.data_trimestre JOIN carrier_dim d ON d.reg_ans = y.reg_ans
GROUP BY y.reg_ans, d.razao_social
HAVING count(*) FILTER (WHERE y.ytd * m.n > m.s) >= 2
