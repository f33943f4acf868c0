SELECT reg_ans, data_trimestre, sum(vl_saldo_final) AS ytd
FROM expense_facts WHERE length(conta_contabil) = 9
GROUP BY reg_ans, data_trimestre
