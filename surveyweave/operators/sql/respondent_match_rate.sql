-- with: links catalogue citations manifest files modules
resp AS (
  SELECT r.SURVEY, r.format, r.module,
         EXISTS (SELECT 1 FROM rm h WHERE h.module = 'Household Member Recode' AND h.SURVEY = r.SURVEY AND h.format = r.format
                   AND h.HV001 IS NOT DISTINCT FROM r.HV001 AND h.HV002 IS NOT DISTINCT FROM r.HV002
                   AND h.HVIDX IS NOT DISTINCT FROM r.HVIDX) AS matched
  FROM rm r WHERE r.module <> 'Household Member Recode'
)
-- select
SELECT SURVEY, format, module, count(*) AS n_rows, count(*) FILTER (WHERE NOT matched) AS n_orphans,
       count(*) FILTER (WHERE matched) / count(*) AS match_share,
       EXISTS (SELECT 1 FROM rm h WHERE h.module = 'Household Member Recode' AND h.SURVEY = resp.SURVEY AND h.format = resp.format) AS has_household
FROM resp GROUP BY SURVEY, format, module
