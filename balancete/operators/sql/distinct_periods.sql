SELECT DISTINCT data_trimestre FROM expense_facts WHERE data_trimestre IS NOT NULL ORDER BY data_trimestre
