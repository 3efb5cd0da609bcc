-- with: modules
SELECT module, source_file, HV001, HV002, HVIDX, V108, V155, V156, MV108, MV155, MV156 FROM mrows WHERE module <> 'Household Member Recode'
