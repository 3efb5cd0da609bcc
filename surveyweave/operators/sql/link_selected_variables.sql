-- with: links catalogue citations manifest files modules
stata AS (SELECT name, SurveyId, FolderName FROM decodable WHERE format = 'stata'),
hh AS (
  SELECT s.SurveyId, s.FolderName, h.hv001 AS a, h.hv002 AS b, h.hvidx AS c, coalesce(l.label, CAST(h.hv104 AS VARCHAR)) AS HV104,
         h.hv105, h.hv106, h.hv270
  FROM household_members h JOIN stata s ON s.name = h.source_file
  LEFT JOIN labels l ON l.source_file = h.source_file AND l.v = 'hv104' AND l.code = h.hv104
),
wo AS (
  SELECT s.SurveyId, s.FolderName, w.v001 AS a, w.v002 AS b, w.v003 AS c, w.v012, w.v133, coalesce(l.label, CAST(w.v155 AS VARCHAR)) AS V155
  FROM women_records w JOIN stata s ON s.name = w.source_file
  LEFT JOIN labels l ON l.source_file = w.source_file AND l.v = 'v155' AND l.code = w.v155
),
me AS (
  SELECT s.SurveyId, s.FolderName, m.mv001 AS a, m.mv002 AS b, m.mv003 AS c, m.mv012, m.mv133, coalesce(l.label, CAST(m.mv155 AS VARCHAR)) AS MV155
  FROM men_records m JOIN stata s ON s.name = m.source_file
  LEFT JOIN labels l ON l.source_file = m.source_file AND l.v = 'mv155' AND l.code = m.mv155
),
people AS (
  SELECT SurveyId, FolderName, a, b, c FROM hh UNION SELECT SurveyId, FolderName, a, b, c FROM wo
  UNION SELECT SurveyId, FolderName, a, b, c FROM me
)
-- select
SELECT k.SurveyId AS SURVEY, k.a AS HV001, k.b AS HV002, k.c AS HVIDX, k.FolderName, h.HV104, h.hv105 AS HV105, h.hv106 AS HV106,
       h.hv270 AS HV270, w.v012 AS V012, w.v133 AS V133, w.V155, m.mv012 AS MV012, m.mv133 AS MV133, m.MV155
FROM people k
LEFT JOIN hh h ON (h.SurveyId, h.FolderName) = (k.SurveyId, k.FolderName) AND h.a IS NOT DISTINCT FROM k.a AND h.b IS NOT DISTINCT FROM k.b AND h.c IS NOT DISTINCT FROM k.c
LEFT JOIN wo w ON (w.SurveyId, w.FolderName) = (k.SurveyId, k.FolderName) AND w.a IS NOT DISTINCT FROM k.a AND w.b IS NOT DISTINCT FROM k.b AND w.c IS NOT DISTINCT FROM k.c
LEFT JOIN me m ON (m.SurveyId, m.FolderName) = (k.SurveyId, k.FolderName) AND m.a IS NOT DISTINCT FROM k.a AND m.b IS NOT DISTINCT FROM k.b AND m.c IS NOT DISTINCT FROM k.c
