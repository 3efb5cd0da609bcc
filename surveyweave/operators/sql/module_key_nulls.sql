SELECT module, source_file, count(*) FILTER (WHERE HV001 IS NULL OR HV002 IS NULL OR HVIDX IS NULL) AS n_rows, count(*) AS n_total
FROM (SELECT 'Household Member Recode' AS module, source_file, hv001 AS HV001, hv002 AS HV002, hvidx AS HVIDX FROM household_members
      UNION ALL SELECT 'Individual Recode', source_file, v001, v002, v003 FROM women_records
      UNION ALL SELECT 'Men''s Recode', source_file, mv001, mv002, mv003 FROM men_records)
GROUP BY module, source_file HAVING count(*) FILTER (WHERE HV001 IS NULL OR HV002 IS NULL OR HVIDX IS NULL) > 0
