SELECT count(*) AS orphan_rows, count(DISTINCT f.reg_ans) AS orphan_carriers
FROM expense_facts f WHERE NOT EXISTS (SELECT 1 FROM carrier_dim d WHERE d.reg_ans = f.reg_ans)
