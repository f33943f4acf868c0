SELECT 'carrier_dim' AS table_name, count(*) AS total FROM carrier_dim
UNION ALL
SELECT 'expense_facts', count(*) FROM expense_facts
