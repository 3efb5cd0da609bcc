SELECT module, source_file, HV001, HV002, HVIDX, n_rows, n_distinct = 1 AS exact_repeats FROM (
  SELECT 'Household Member Recode' AS module, source_file, hv001 AS HV001, hv002 AS HV002, hvidx AS HVIDX, count(*) AS n_rows,
         count(DISTINCT household_members) AS n_distinct
  FROM household_members GROUP BY ALL
  UNION ALL
  SELECT 'Individual Recode', source_file, v001, v002, v003, count(*), count(DISTINCT women_records) FROM women_records GROUP BY ALL
  UNION ALL
  SELECT 'Men''s Recode', source_file, mv001, mv002, mv003, count(*), count(DISTINCT men_records) FROM men_records GROUP BY ALL
) WHERE n_rows > 1
