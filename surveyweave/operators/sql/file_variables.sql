-- with: links catalogue citations manifest files
expected(module, variable) AS (VALUES
  ('Household Member Recode', 'hhid'), ('Household Member Recode', 'hv001'), ('Household Member Recode', 'hv002'),
  ('Household Member Recode', 'hvidx'), ('Household Member Recode', 'hv005'),
  ('Individual Recode', 'caseid'), ('Individual Recode', 'v001'), ('Individual Recode', 'v002'), ('Individual Recode', 'v003'),
  ('Individual Recode', 'v005'), ('Individual Recode', 'v108'), ('Individual Recode', 'v155'), ('Individual Recode', 'v156'),
  ('Men''s Recode', 'mcaseid'), ('Men''s Recode', 'mv001'), ('Men''s Recode', 'mv002'), ('Men''s Recode', 'mv003'),
  ('Men''s Recode', 'mv005'), ('Men''s Recode', 'mv108'), ('Men''s Recode', 'mv155'), ('Men''s Recode', 'mv156'))
-- select
SELECT d.name, d.format, d.FileType AS module, e.variable, s.spelled IS NOT NULL AS present, s.spelled
FROM decodable d JOIN expected e ON e.module = d.FileType
LEFT JOIN (SELECT source_file, lower(var) AS v, min(var) AS spelled FROM variable_labels GROUP BY ALL) s
  ON s.source_file = d.name AND s.v = e.variable
