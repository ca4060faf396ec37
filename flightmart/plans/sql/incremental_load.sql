WITH ${daily_load_steps}
SELECT * FROM added UNION ALL BY NAME SELECT * FROM remaining
