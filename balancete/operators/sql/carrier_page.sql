WITH m AS (SELECT * FROM carrier_dim),
t AS (SELECT count(*) AS total, CAST(ceil(count(*) / 10) AS BIGINT) AS total_pages FROM m)
SELECT m.reg_ans, m.cnpj, m.razao_social, m.uf, m.modalidade, t.total, t.total_pages
FROM (SELECT * FROM m ORDER BY reg_ans LIMIT 10 OFFSET 0) m CROSS JOIN t
