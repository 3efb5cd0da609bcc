-- with: links catalogue citations manifest files modules runs finals
people AS (
  SELECT c.SurveyId AS s, h.hv001 AS c, h.hv002 AS h, 1 AS member, NULL AS answer
  FROM (SELECT DISTINCT * FROM household_members) h JOIN chosen c ON c.name = h.source_file
  UNION ALL
  SELECT c.SurveyId, w.v001, w.v002, 0, coalesce(w.v155, w.v108)
  FROM (SELECT DISTINCT * FROM women_records) w JOIN chosen c ON c.name = w.source_file
  UNION ALL
  SELECT c.SurveyId, m.mv001, m.mv002, 0, coalesce(m.mv155, m.mv108)
  FROM (SELECT DISTINCT * FROM men_records) m JOIN chosen c ON c.name = m.source_file
)
-- select
SELECT s AS SURVEY, c AS cluster, h AS household, sum(member) AS n_members,
       count(*) FILTER (WHERE answer IN (0, 1, 2, 4)) AS n_answered, count(*) FILTER (WHERE answer IN (1, 2)) AS n_readers,
       CASE WHEN n_readers > 0 THEN 'reader' WHEN n_answered > 0 THEN 'no_reader' ELSE 'unknown' END AS status
FROM people GROUP BY s, c, h
