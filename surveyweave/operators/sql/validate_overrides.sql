-- with: links catalogue citations
SELECT o.ISO, o.year, o.SurveyYearLabel,
       CASE WHEN NOT EXISTS (SELECT 1 FROM rounds r WHERE r.ISO3_CountryCode = o.ISO AND r.SurveyYearLabel = o.SurveyYearLabel) THEN 'no_round'
            WHEN NOT EXISTS (SELECT 1 FROM coverage c WHERE c.ISO = o.ISO AND c.year = o.year) THEN 'no_citation'
            WHEN EXISTS (SELECT 1 FROM overrides x WHERE x.ISO = o.ISO AND x.year = o.year AND x.SurveyYearLabel <> o.SurveyYearLabel) THEN 'conflict'
            ELSE 'ok' END AS status,
       o.n_copies
FROM (SELECT ISO, year, SurveyYearLabel, count(*) AS n_copies FROM overrides GROUP BY ALL) o
