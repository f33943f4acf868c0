SELECT 'Dates NULL' AS check_name, count(*) FILTER (WHERE data_trimestre IS NULL) AS total FROM expense_facts
UNION ALL
SELECT 'Values NULL', count(*) FILTER (WHERE vl_saldo_final IS NULL) FROM expense_facts
