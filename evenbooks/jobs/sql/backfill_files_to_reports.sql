WITH classified AS {{backfilled_rows}}
FROM {{reported_detail}}
