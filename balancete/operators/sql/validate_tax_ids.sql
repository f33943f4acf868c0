SELECT file_row, cnpj, repaired, coalesce((SELECT CASE WHEN length(p) <> 14 OR regexp_full_match(p, '0{14}|1{14}|2{14}|3{14}|4{14}|5{14}|6{14}|7{14}|8{14}|9{14}') THEN false
        ELSE (CASE WHEN s1 % 11 < 2 THEN 0 ELSE 11 - s1 % 11 END) = CAST(substr(p, 13, 1) AS INTEGER)
         AND (CASE WHEN s2 % 11 < 2 THEN 0 ELSE 11 - s2 % 11 END) = CAST(substr(p, 14, 1) AS INTEGER) END
 FROM (SELECT p,
              CASE WHEN length(p) = 14 THEN list_sum(list_transform(range(1, 13), lambda i: CAST(substr(p, i, 1) AS INTEGER) * [5,4,3,2,9,8,7,6,5,4,3,2][i])) END AS s1,
              CASE WHEN length(p) = 14 THEN list_sum(list_transform(range(1, 14), lambda i: CAST(substr(p, i, 1) AS INTEGER) * [6,5,4,3,2,9,8,7,6,5,4,3,2][i])) END AS s2
       FROM (SELECT CASE WHEN length(dg) BETWEEN 10 AND 13 THEN lpad(dg, 14, '0') ELSE dg END AS p
             FROM (SELECT regexp_replace(coalesce(repaired, ''), '[^0-9]', '', 'g') AS dg)))), false) AS is_valid
FROM (SELECT file_row, cnpj, CASE WHEN length(t) > 0 AND length(t) < 14 THEN lpad(t, 14, '0') ELSE t END AS repaired
      FROM (SELECT file_row, cnpj, regexp_replace(cnpj, '\.0$', '') AS t FROM carrier_registry))
