spans AS (
  SELECT label,
    CASE WHEN regexp_full_match(label, '[0-9]{4}') THEN CAST(label AS INTEGER)
         WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}') THEN CAST(substr(label, 1, 4) AS INTEGER)
         WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{4}') AND CAST(substr(label, 6, 4) AS INTEGER) >= CAST(substr(label, 1, 4) AS INTEGER)
           THEN CAST(substr(label, 1, 4) AS INTEGER) END AS s,
    CASE WHEN regexp_full_match(label, '[0-9]{4}') THEN CAST(label AS INTEGER)
         WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}') THEN
           CAST(substr(label, 1, 4) AS INTEGER) - CAST(substr(label, 1, 4) AS INTEGER) % 100 + CAST(substr(label, 6, 2) AS INTEGER)
           + CASE WHEN CAST(substr(label, 6, 2) AS INTEGER) < CAST(substr(label, 1, 4) AS INTEGER) % 100 THEN 100 ELSE 0 END
         WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{4}') AND CAST(substr(label, 6, 4) AS INTEGER) >= CAST(substr(label, 1, 4) AS INTEGER)
           THEN CAST(substr(label, 6, 4) AS INTEGER) END AS e
  FROM (SELECT SurveyYearLabel AS label FROM rounds UNION SELECT year FROM coverage)
),
cited_nm AS (
  SELECT DISTINCT c.ISO, c.year FROM coverage c
  WHERE c.ISO IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rounds r WHERE r.ISO3_CountryCode = c.ISO AND r.SurveyYearLabel = c.year)
),
cands AS (
  SELECT DISTINCT r.ISO3_CountryCode, r.SurveyYearLabel FROM rounds r
  WHERE r.ISO3_CountryCode IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM coverage c WHERE r.ISO3_CountryCode = c.ISO AND r.SurveyYearLabel = c.year)
),
pairs AS (
  SELECT c.ISO, c.year, k.SurveyYearLabel, ks.s AS rs, ks.e AS re
  FROM cited_nm c JOIN spans cs ON cs.label = c.year
  JOIN cands k ON k.ISO3_CountryCode = c.ISO
  JOIN spans ks ON ks.label = k.SurveyYearLabel
  WHERE cs.s IS NOT NULL AND ks.s IS NOT NULL AND cs.s <= ks.e AND ks.s <= cs.e
),
suggestions AS (
  SELECT ISO, year, arg_min(SurveyYearLabel, (-re, -rs, SurveyYearLabel)) AS SurveyYearLabel,
         count(DISTINCT SurveyYearLabel) AS n_candidates
  FROM pairs GROUP BY ISO, year
)
