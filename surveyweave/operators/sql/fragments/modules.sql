labels AS (
  SELECT source_file, lower(var) AS v, code, min(label) AS label FROM value_labels GROUP BY ALL
),
women_l AS (
  SELECT w.source_file, w.caseid, w.v001, w.v002, w.v003, w.v005,
         coalesce(l108.label, CAST(w.v108 AS VARCHAR)) AS lab108, coalesce(l155.label, CAST(w.v155 AS VARCHAR)) AS lab155,
         coalesce(l156.label, CAST(w.v156 AS VARCHAR)) AS lab156
  FROM women_records w
  LEFT JOIN labels l108 ON l108.source_file = w.source_file AND l108.v = 'v108' AND l108.code = w.v108
  LEFT JOIN labels l155 ON l155.source_file = w.source_file AND l155.v = 'v155' AND l155.code = w.v155
  LEFT JOIN labels l156 ON l156.source_file = w.source_file AND l156.v = 'v156' AND l156.code = w.v156
),
men_l AS (
  SELECT m.source_file, m.mcaseid, m.mv001, m.mv002, m.mv003, m.mv005,
         coalesce(l108.label, CAST(m.mv108 AS VARCHAR)) AS lab108, coalesce(l155.label, CAST(m.mv155 AS VARCHAR)) AS lab155,
         coalesce(l156.label, CAST(m.mv156 AS VARCHAR)) AS lab156
  FROM men_records m
  LEFT JOIN labels l108 ON l108.source_file = m.source_file AND l108.v = 'mv108' AND l108.code = m.mv108
  LEFT JOIN labels l155 ON l155.source_file = m.source_file AND l155.v = 'mv155' AND l155.code = m.mv155
  LEFT JOIN labels l156 ON l156.source_file = m.source_file AND l156.v = 'mv156' AND l156.code = m.mv156
),
mrows AS (
  SELECT 'Household Member Recode' AS module, source_file, hv001 AS HV001, hv002 AS HV002, hvidx AS HVIDX, hhid AS HHID,
         NULL::VARCHAR AS CASEID, NULL::VARCHAR AS MCASEID, hv005 AS HV005, NULL::BIGINT AS V005, NULL::BIGINT AS MV005,
         NULL::VARCHAR AS V108, NULL::VARCHAR AS V155, NULL::VARCHAR AS V156,
         NULL::VARCHAR AS MV108, NULL::VARCHAR AS MV155, NULL::VARCHAR AS MV156
  FROM household_members
  UNION ALL
  SELECT 'Individual Recode', source_file, v001, v002, v003, NULL, caseid, NULL, NULL, v005, NULL, lab108, lab155, lab156, NULL, NULL, NULL
  FROM women_l
  UNION ALL
  SELECT 'Men''s Recode', source_file, mv001, mv002, mv003, NULL, NULL, mcaseid, NULL, NULL, mv005, NULL, NULL, NULL, lab108, lab155, lab156
  FROM men_l
),
rm AS (
  SELECT d.SurveyId AS SURVEY, d.FolderName, d.format, r.*
  FROM mrows r JOIN decodable d ON d.name = r.source_file
)
