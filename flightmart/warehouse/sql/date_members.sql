-- The date dimension of the caller's flight_dates.
SELECT DISTINCT flight_date, year(flight_date)::INT AS year, quarter(flight_date)::INT AS quarter,
       month(flight_date)::INT AS month, dayname(flight_date) AS day_of_week,
       (isodow(flight_date) >= 6)::INT AS is_weekend,
       (flight_date IN (SELECT holiday_date FROM (${federal_holidays})))::INT AS is_us_holiday
FROM flight_dates
WHERE flight_date IS NOT NULL
