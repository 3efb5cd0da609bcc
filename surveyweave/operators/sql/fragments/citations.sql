cls AS (
  SELECT submission_id, NOTE, received_at,
         NULLIF(regexp_extract(NOTE, '^[\pL\pN_]+\s+DHS\s\d+[^\pL\pN_]*\d+[^\pL\pN_]', 0), '') AS m
  FROM submissions
),
tok AS (
  SELECT *, CASE WHEN m IS NOT NULL THEN string_split(substr(m, 1, length(m) - 1), ' ') END AS t FROM cls
),
classified AS (
  SELECT submission_id, NOTE, received_at,
         CASE WHEN NOTE IS NULL OR (t IS NOT NULL AND len(t) < 3) THEN 'rejected'
              WHEN t IS NOT NULL THEN 'cited' ELSE 'other_source' END AS status,
         CASE WHEN NOTE IS NULL THEN 'null_note' WHEN t IS NOT NULL AND len(t) < 3 THEN 'short_citation' END AS reason,
         CASE WHEN len(t) >= 3 THEN t[1] END AS country,
         CASE WHEN len(t) >= 3 THEN t[3] END AS year
  FROM tok
),
aliased AS (
  SELECT submission_id, NOTE, received_at, year,
         CASE country WHEN 'Morvania' THEN 'Morvania (Federal Republic of)' WHEN 'Kestovia' THEN 'Ellandra'
                      ELSE country END AS country
  FROM classified WHERE status = 'cited'
),
resolved AS (
  SELECT a.submission_id, a.country, a.year, c.COUNTRY_ID AS ISO, a.received_at
  FROM aliased a LEFT JOIN country_codes c ON c.COUNTRY_NAME_EN = a.country
),
coverage AS (SELECT DISTINCT year, country, ISO FROM resolved)
