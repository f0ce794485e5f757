SELECT * EXCLUDE outcome FROM {{numbered_outcomes}}
