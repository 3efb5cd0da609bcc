-- with: links catalogue citations manifest files
book AS (
  SELECT DISTINCT v.var, v.label, d.SurveyId AS survey FROM variable_labels v JOIN decodable d ON d.name = v.source_file
  WHERE upper(v.var) IN ('V155','V156','MV155','MV156','V108','MV108','MCASEID','HHID','CASEID','HV001','HV002','HVIDX','HV005',
                         'MV001','MV002','MV003','MV005','V001','V002','V003','V005')
)
-- select
SELECT upper(var) AS var_upper, count(DISTINCT label) AS n_labels, list_sort(list(DISTINCT label)) AS labels,
       count(DISTINCT survey) AS n_surveys
FROM book WHERE label IS NOT NULL GROUP BY upper(var) HAVING count(DISTINCT label) >= 2
