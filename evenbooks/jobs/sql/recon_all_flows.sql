WITH classified AS {{given_rows}}
FROM {{detail_of_classified}}
