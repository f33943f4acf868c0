SELECT reg_ans, cnpj, razao_social, uf, modalidade FROM carrier_dim
WHERE coalesce(strip_accents(lower(razao_social)) LIKE '%saude%', false) OR coalesce(cnpj LIKE '%saude%', false)
