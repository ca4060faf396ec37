WITH flight_dates AS (SELECT flight_date FROM (${flight_clean}))
SELECT * FROM (${federal_holidays})
WHERE year(holiday_date) IN (SELECT year(flight_date) FROM flight_dates)
