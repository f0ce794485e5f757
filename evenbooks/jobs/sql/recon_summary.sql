WITH classified AS {{given_rows}}
FROM {{summary_of_classified}}
