lk_h AS (SELECT SURVEY, FolderName, HV001, HV002, HVIDX, HHID, HV005 FROM linkin WHERE module = 'Household Member Recode'),
lk_w AS (SELECT SURVEY, FolderName, HV001, HV002, HVIDX, CASEID, V005, V108, V155, V156 FROM linkin WHERE module = 'Individual Recode'),
lk_m AS (SELECT SURVEY, FolderName, HV001, HV002, HVIDX, MCASEID, MV005, MV108, MV155, MV156 FROM linkin WHERE module = 'Men''s Recode'),
lk_hw AS (
  SELECT coalesce(h.SURVEY, w.SURVEY) AS SURVEY, coalesce(h.FolderName, w.FolderName) AS FolderName,
         CASE WHEN h.SURVEY IS NOT NULL THEN h.HV001 ELSE w.HV001 END AS HV001,
         CASE WHEN h.SURVEY IS NOT NULL THEN h.HV002 ELSE w.HV002 END AS HV002,
         CASE WHEN h.SURVEY IS NOT NULL THEN h.HVIDX ELSE w.HVIDX END AS HVIDX,
         h.HHID, h.HV005, w.CASEID, w.V005, w.V108, w.V155, w.V156
  FROM lk_h h FULL OUTER JOIN lk_w w ON h.SURVEY = w.SURVEY AND h.FolderName = w.FolderName
       AND h.HV001 IS NOT DISTINCT FROM w.HV001 AND h.HV002 IS NOT DISTINCT FROM w.HV002 AND h.HVIDX IS NOT DISTINCT FROM w.HVIDX
),
linked AS (
  SELECT coalesce(hw.SURVEY, m.SURVEY) AS SURVEY,
         CASE WHEN hw.SURVEY IS NOT NULL THEN hw.HV001 ELSE m.HV001 END AS HV001,
         CASE WHEN hw.SURVEY IS NOT NULL THEN hw.HV002 ELSE m.HV002 END AS HV002,
         CASE WHEN hw.SURVEY IS NOT NULL THEN hw.HVIDX ELSE m.HVIDX END AS HVIDX,
         hw.HHID, hw.CASEID, m.MCASEID, hw.HV005, hw.V005, m.MV005, hw.V108, hw.V155, hw.V156, m.MV108, m.MV155, m.MV156,
         coalesce(hw.FolderName, m.FolderName) AS FolderName
  FROM lk_hw hw FULL OUTER JOIN lk_m m ON hw.SURVEY = m.SURVEY AND hw.FolderName = m.FolderName
       AND hw.HV001 IS NOT DISTINCT FROM m.HV001 AND hw.HV002 IS NOT DISTINCT FROM m.HV002 AND hw.HVIDX IS NOT DISTINCT FROM m.HVIDX
)
