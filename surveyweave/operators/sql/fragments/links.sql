links_all AS (
  SELECT url,
         TRY_CAST(NULLIF(regexp_extract(url, 'surv_id=(\d+)', 1), '') AS BIGINT) AS SurveyNum,
         upper(NULLIF(regexp_extract(url, 'Filename=([\pL\pN_]+[^\pL\pN_]zip)', 1), '')) AS FileName
  FROM download_links
  WHERE NOT regexp_full_match(coalesce(url, ''), '\s*')
),
links AS (
  SELECT url, SurveyNum, FileName FROM links_all WHERE SurveyNum IS NOT NULL AND FileName IS NOT NULL
)
