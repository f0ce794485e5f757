SELECT * EXCLUDE (side, outcome) FROM {{numbered_outcomes}} WHERE side = 'counterpart' AND outcome = 'break'
