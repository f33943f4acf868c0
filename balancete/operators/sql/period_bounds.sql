SELECT min(data_trimestre) AS first_dt, max(data_trimestre) AS last_dt
FROM expense_facts WHERE length(conta_contabil) = 9
