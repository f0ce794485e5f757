SELECT * EXCLUDE (side, outcome) FROM {{numbered_outcomes}} WHERE side = 'primary' AND outcome = 'break'
