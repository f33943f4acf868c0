WITH y AS (SELECT DISTINCT reg_ans, data_trimestre FROM expense_facts WHERE length(conta_contabil) = 9),
s AS (SELECT reg_ans, min(data_trimestre) AS lo, max(data_trimestre) AS hi FROM y GROUP BY reg_ans),
e AS (SELECT reg_ans, CAST(unnest(generate_series(lo, hi, INTERVAL 3 MONTH)) AS DATE) AS missing_period FROM s)
SELECT e.reg_ans, e.missing_period FROM e
JOIN s ON s.reg_ans = e.reg_ans
WHERE e.missing_period > s.lo AND e.missing_period < s.hi
  AND NOT EXISTS (SELECT 1 FROM y WHERE y.reg_ans = e.reg_ans AND y.data_trimestre = e.missing_period)
