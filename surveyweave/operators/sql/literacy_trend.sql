-- with: links catalogue citations manifest files modules runs finals
answered AS (
  SELECT c.SurveyId AS SURVEY, 'female' AS sex, w.v001 AS cluster, w.v005 / 1000000.0 AS w, coalesce(w.v155, w.v108) AS answer
  FROM (SELECT DISTINCT * FROM women_records) w JOIN chosen c ON c.name = w.source_file
  UNION ALL
  SELECT c.SurveyId, 'male', m.mv001, m.mv005 / 1000000.0, coalesce(m.mv155, m.mv108)
  FROM (SELECT DISTINCT * FROM men_records) m JOIN chosen c ON c.name = m.source_file
),
eligible AS (SELECT *, CASE WHEN answer IN (1, 2) THEN 1 ELSE 0 END AS y FROM answered WHERE answer BETWEEN 0 AND 4),
shares AS (
  SELECT SURVEY, sex, sum(w * y) / sum(w) AS p, sum(w) AS total, count(DISTINCT cluster) AS n
  FROM eligible GROUP BY ALL HAVING sum(w) > 0
),
spread AS (
  SELECT SURVEY, sex, sum(d * d) AS ss FROM (
    SELECT e.SURVEY, e.sex, e.cluster, sum(e.w * (e.y - s.p)) AS d
    FROM eligible e JOIN shares s ON s.SURVEY = e.SURVEY AND s.sex = e.sex GROUP BY ALL) GROUP BY ALL
),
surveys AS (
  SELECT SurveyId AS SURVEY, min(ISO3_CountryCode) AS ISO, min(SurveyYearLabel) AS label
  FROM resolved_files WHERE matched GROUP BY ALL
),
dated AS (
  SELECT i.ISO, s.sex, s.SURVEY, s.p, CASE WHEN s.n > 1 THEN s.n / (s.n - 1) * x.ss / (s.total * s.total) END AS v,
         CAST(substr(i.label, 1, 4) AS INT) AS start_year
  FROM shares s JOIN spread x ON x.SURVEY = s.SURVEY AND x.sex = s.sex JOIN surveys i ON i.SURVEY = s.SURVEY
  WHERE regexp_full_match(i.label, '[0-9]{4}(-[0-9]{2})?')
     OR (regexp_full_match(i.label, '[0-9]{4}-[0-9]{4}') AND substr(i.label, 6) >= substr(i.label, 1, 4))
),
pairs AS (
  SELECT *, lag(SURVEY) OVER o AS previous, lag(p) OVER o AS previous_p, lag(v) OVER o AS previous_v
  FROM dated WINDOW o AS (PARTITION BY ISO, sex ORDER BY start_year, SURVEY)
)
-- select
SELECT ISO, sex, SURVEY, previous, p AS share, previous_p AS previous_share, p - previous_p AS change, sqrt(v + previous_v) AS std_error
FROM pairs WHERE previous IS NOT NULL
