pages AS (
  SELECT saved_at, CAST(doc->>'Page' AS INT) AS page, CAST(doc->>'TotalPages' AS INT) AS total, doc->'Data' AS data
  FROM (SELECT saved_at, CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS doc FROM publisher_responses WHERE endpoint = 'datasets')
  WHERE doc->>'Page' IS NOT NULL AND doc->>'TotalPages' IS NOT NULL AND json_type(doc->'Data') = 'ARRAY'
),
counted AS (
  SELECT saved_at, row_number() OVER (ORDER BY saved_at) AS seq FROM pages GROUP BY saved_at
  HAVING min(total) = max(total) AND count(DISTINCT page) FILTER (WHERE page BETWEEN 1 AND total) = max(total)
),
held AS (
  SELECT DISTINCT CAST(r->>'SurveyNum' AS BIGINT) AS SurveyNum, upper(r->>'FileName') AS FileName, r->>'SurveyId' AS SurveyId,
         r->>'FileType' AS FileType, r->>'SurveyYearLabel' AS SurveyYearLabel, r->>'DHS_CountryCode' AS DHS_CountryCode,
         r->>'CountryName' AS CountryName, CAST(r->>'FileSize' AS BIGINT) AS FileSize, r->>'FileDateLastModified' AS FileDateLastModified, saved_at, seq
  FROM (SELECT saved_at, unnest(CAST(data AS JSON[])) AS r FROM pages) JOIN counted USING (saved_at)
),
history AS (
  SELECT * EXCLUDE (run, a, b), b = (SELECT max(seq) FROM counted) AS current,
         CASE WHEN NOT EXISTS (SELECT 1 FROM held h WHERE h.SurveyNum = x.SurveyNum AND h.FileName = x.FileName AND h.seq < a) THEN 'new'
              WHEN NOT EXISTS (SELECT 1 FROM held h WHERE h.SurveyNum = x.SurveyNum AND h.FileName = x.FileName AND h.seq = a - 1) THEN 'returned'
              ELSE 'changed' END AS change
  FROM (
    SELECT * EXCLUDE (saved_at, seq), min(saved_at) AS first_seen, max(saved_at) AS last_seen, min(seq) AS a, max(seq) AS b
    FROM (SELECT *, seq - row_number() OVER (PARTITION BY SurveyNum, FileName, SurveyId, FileType, SurveyYearLabel, DHS_CountryCode,
                                            CountryName, FileSize, FileDateLastModified ORDER BY seq) AS run FROM held)
    GROUP BY ALL
  ) x
)
