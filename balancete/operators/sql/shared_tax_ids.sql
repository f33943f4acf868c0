WITH r AS (SELECT reg_ans, regexp_replace(cnpj, '\.0$', '') AS c FROM carrier_dim),
p AS (SELECT reg_ans, CASE WHEN length(c) > 0 AND length(c) < 14 THEN lpad(c, 14, '0') ELSE c END AS cnpj FROM r)
SELECT cnpj, count(DISTINCT reg_ans) AS carriers, list_sort(list(DISTINCT reg_ans)) AS reg_ans_list
FROM p WHERE cnpj IS NOT NULL AND cnpj <> ''
GROUP BY cnpj HAVING count(DISTINCT reg_ans) >= 2
