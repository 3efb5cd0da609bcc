SELECT 'Household Member Recode' AS module, source_file, hv001 AS HV001, hv002 AS HV002, hvidx AS HVIDX, hhid AS HHID,
       NULL::VARCHAR AS CASEID, NULL::VARCHAR AS MCASEID, hv005 AS HV005, NULL::BIGINT AS V005, NULL::BIGINT AS MV005
FROM household_members
UNION ALL SELECT 'Individual Recode', source_file, v001, v002, v003, NULL, caseid, NULL, NULL, v005, NULL FROM women_records
UNION ALL SELECT 'Men''s Recode', source_file, mv001, mv002, mv003, NULL, NULL, mcaseid, NULL, NULL, mv005 FROM men_records
