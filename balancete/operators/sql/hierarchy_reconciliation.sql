WITH parents AS (SELECT reg_ans, data_trimestre, conta_contabil, sum(vl_saldo_final) AS parent_total
                 FROM expense_facts WHERE length(conta_contabil) < 9
                 GROUP BY reg_ans, data_trimestre, conta_contabil),
leaves AS (SELECT reg_ans, data_trimestre, conta_contabil, vl_saldo_final FROM expense_facts
           WHERE length(conta_contabil) = 9)
SELECT p.reg_ans, p.data_trimestre, p.conta_contabil, p.parent_total,
       coalesce(sum(l.vl_saldo_final), 0) AS leaf_total,
       p.parent_total - coalesce(sum(l.vl_saldo_final), 0) AS difference
FROM parents p LEFT JOIN leaves l
  ON l.reg_ans = p.reg_ans AND l.data_trimestre = p.data_trimestre AND starts_with(l.conta_contabil, p.conta_contabil)
GROUP BY p.reg_ans, p.data_trimestre, p.conta_contabil, p.parent_total
