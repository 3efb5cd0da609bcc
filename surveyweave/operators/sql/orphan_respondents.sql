-- with: links catalogue citations manifest files modules
SELECT r.SURVEY, r.format, r.module, r.source_file, r.HV001, r.HV002, r.HVIDX,
       CASE WHEN r.module = 'Individual Recode' THEN r.CASEID ELSE r.MCASEID END AS respondent_id
FROM rm r WHERE r.module <> 'Household Member Recode' AND NOT EXISTS (
  SELECT 1 FROM rm h WHERE h.module = 'Household Member Recode' AND h.SURVEY = r.SURVEY AND h.format = r.format
    AND h.HV001 IS NOT DISTINCT FROM r.HV001 AND h.HV002 IS NOT DISTINCT FROM r.HV002 AND h.HVIDX IS NOT DISTINCT FROM r.HVIDX)
