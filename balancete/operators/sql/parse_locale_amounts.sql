SELECT source_file, row_in_file,
       CASE WHEN vl_saldo_inicial IS NULL THEN NULL
            ELSE coalesce(TRY_CAST(replace(replace(vl_saldo_inicial, '.', ''), ',', '.') AS DECIMAL(18,2)), 0) END
         AS opening_amount,
       CASE WHEN vl_saldo_final IS NULL THEN NULL
            ELSE coalesce(TRY_CAST(replace(replace(vl_saldo_final, '.', ''), ',', '.') AS DECIMAL(18,2)), 0) END
         AS amount
FROM filing_lines
