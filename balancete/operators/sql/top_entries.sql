SELECT row_number() OVER (ORDER BY f.vl_saldo_final DESC, f.id) AS rank, f.id, f.reg_ans, d.razao_social,
       f.data_trimestre, f.vl_saldo_final
FROM expense_facts f JOIN carrier_dim d ON d.reg_ans = f.reg_ans
WHERE length(f.conta_contabil) = 9
ORDER BY f.vl_saldo_final DESC, f.id LIMIT 5
