-- with: links catalogue citations manifest files modules runs finals
answered AS (
  SELECT c.SurveyId, c.format, c.ISO3_CountryCode, c.SurveyYearLabel, 'female' AS sex, w.caseid AS id, w.v001 AS c1,
         w.v002 AS h1, w.v003 AS l1, w.v012 AS age, w.v005 / 1000000.0 AS weight, coalesce(w.v155, w.v108) AS answer
  FROM (SELECT DISTINCT * FROM women_records) w JOIN chosen c ON c.name = w.source_file
  UNION ALL
  SELECT c.SurveyId, c.format, c.ISO3_CountryCode, c.SurveyYearLabel, 'male', m.mcaseid, m.mv001, m.mv002, m.mv003, m.mv012,
         m.mv005 / 1000000.0, coalesce(m.mv155, m.mv108)
  FROM (SELECT DISTINCT * FROM men_records) m JOIN chosen c ON c.name = m.source_file
),
members AS (
  SELECT d.SurveyId, d.format, h.hv001, h.hv002, h.hvidx, min(h.hv009) AS hv009, min(h.hv101) AS hv101, min(h.hv271) AS hv271
  FROM (SELECT DISTINCT * FROM household_members) h JOIN decodable d ON d.name = h.source_file
  GROUP BY ALL HAVING count(*) = 1
)
-- select
SELECT a.SurveyId AS SURVEY, a.ISO3_CountryCode AS ISO, a.SurveyYearLabel AS year, a.sex, a.id AS respondent_id,
       a.c1 AS cluster, a.h1 AS household, a.l1 AS line, a.age, a.weight,
       CASE a.answer WHEN 0 THEN 'none' WHEN 1 THEN 'part' WHEN 2 THEN 'full' WHEN 3 THEN 'no_card' WHEN 4 THEN 'blind' END AS literacy,
       h.hv009 AS hh_size, h.hv101 AS relation, h.hv271 AS wealth_score
FROM answered a LEFT JOIN members h
  ON h.SurveyId = a.SurveyId AND h.format = a.format AND h.hv001 = a.c1 AND h.hv002 = a.h1 AND h.hvidx = a.l1
