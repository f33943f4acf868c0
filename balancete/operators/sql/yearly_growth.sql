WITH y AS (SELECT f.reg_ans, d.razao_social, f.data_trimestre, sum(f.vl_saldo_final) AS ytd
           FROM expense_facts f JOIN carrier_dim d ON d.reg_ans = f.reg_ans
           WHERE length(f.conta_contabil) = 9 GROUP BY f.reg_ans, d.razao_social, f.data_trimestre),
q AS (SELECT reg_ans, razao_social, year(data_trimestre) AS year,
             max(CASE WHEN month(data_trimestre) = 1 AND day(data_trimestre) = 1 THEN ytd END) AS q1,
             max(CASE WHEN month(data_trimestre) = 4 AND day(data_trimestre) = 1 THEN ytd END) AS q2,
             max(CASE WHEN month(data_trimestre) = 7 AND day(data_trimestre) = 1 THEN ytd END) AS q3
      FROM y GROUP BY reg_ans, razao_social, year(data_trimestre))
SELECT reg_ans, razao_social, CAST(year AS INTEGER) AS year, q1 AS first_q_val, q3 - q2 AS last_q_val,
       round(((q3 - q2) - q1) * 100 / q1, 6) AS growth_pct
FROM q WHERE q1 > 0 AND q2 IS NOT NULL AND q3 IS NOT NULL
