WITH ids AS (SELECT DISTINCT cnpj AS tax_id FROM carrier_registry WHERE cnpj IS NOT NULL)
SELECT ids.tax_id, arg_min(d.reg_ans, d.reg_ans) AS reg_ans, arg_min(d.cnpj, d.reg_ans) AS cnpj,
       arg_min(d.razao_social, d.reg_ans) AS razao_social, arg_min(d.uf, d.reg_ans) AS uf,
       arg_min(d.modalidade, d.reg_ans) AS modalidade
FROM ids JOIN carrier_dim d ON d.cnpj = ids.tax_id
GROUP BY ids.tax_id
