WITH b AS (
  SELECT regexp_replace(cd_conta_contabil, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS account,
         regexp_replace(reg_ans, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS carrier_id,
         regexp_replace(descricao, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS description
  FROM filing_lines WHERE cd_conta_contabil IS NOT NULL),
u AS (SELECT account, count(*) AS rows, count(DISTINCT carrier_id) AS carriers, count(DISTINCT description) AS descriptions
      FROM b GROUP BY account),
c AS (SELECT account, description, count(*) AS n FROM b WHERE description IS NOT NULL GROUP BY account, description),
t AS (SELECT account, description AS top_description
      FROM (SELECT *, row_number() OVER (PARTITION BY account ORDER BY n DESC, description) AS rn FROM c) WHERE rn = 1)
SELECT u.account, CAST(length(u.account) AS INTEGER) AS level, length(u.account) = 9 AS is_leaf,
       u.rows, u.carriers, u.descriptions, t.top_description
FROM u LEFT JOIN t ON t.account = u.account
