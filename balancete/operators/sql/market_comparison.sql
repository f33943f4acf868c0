WITH y AS (SELECT reg_ans, data_trimestre, sum(vl_saldo_final) AS ytd FROM expense_facts
           WHERE length(conta_contabil) = 9 GROUP BY reg_ans, data_trimestre),
m AS (SELECT data_trimestre, sum(ytd) AS s, count(*) AS n FROM y GROUP BY data_trimestre)
SELECT y.reg_ans, y.data_trimestre, y.ytd, round(m.s / m.n, 6) AS avg_market_expense, y.ytd * m.n > m.s AS is_above
FROM y JOIN m ON m.data_trimestre = y.data_trimestre
