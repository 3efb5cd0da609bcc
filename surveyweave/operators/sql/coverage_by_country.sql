-- with: links catalogue citations manifest
SELECT r.ISO3_CountryCode, count(*) AS n_rounds,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM coverage c WHERE c.year = r.SurveyYearLabel AND c.ISO IS NOT DISTINCT FROM r.ISO3_CountryCode)) AS n_exact,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cov_lab c WHERE c.lab = r.SurveyYearLabel AND c.ISO IS NOT DISTINCT FROM r.ISO3_CountryCode)) AS n_matched,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cov_lab c WHERE c.lab = r.SurveyYearLabel AND c.ISO IS NOT DISTINCT FROM r.ISO3_CountryCode)) AS n_gaps,
       (SELECT count(*) FROM (SELECT DISTINCT c.year, c.country FROM cov_lab c
          WHERE c.ISO IS NOT DISTINCT FROM r.ISO3_CountryCode
            AND NOT EXISTS (SELECT 1 FROM cov_lab c2 JOIN rounds r2 ON c2.lab = r2.SurveyYearLabel AND c2.ISO IS NOT DISTINCT FROM r2.ISO3_CountryCode
                            WHERE c2.year = c.year AND c2.country = c.country AND c2.ISO IS NOT DISTINCT FROM c.ISO))) AS n_cited_unmatched
FROM rounds r GROUP BY r.ISO3_CountryCode
