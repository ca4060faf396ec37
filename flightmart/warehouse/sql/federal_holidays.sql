-- The actual and observed holidays in and just after the years of the caller's flight_dates.
WITH years AS (
    SELECT DISTINCT unnest([year(flight_date), year(flight_date) + 1]) AS y FROM flight_dates
), days AS (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS d FROM years
), actual AS (
    SELECT d, coalesce(
        CASE strftime(d, '%B %-d')
            WHEN 'January 1' THEN 'New Year''s Day' WHEN 'July 4' THEN 'Independence Day'
            WHEN 'November 11' THEN 'Veterans Day' WHEN 'December 25' THEN 'Christmas Day'
            WHEN 'June 19' THEN if(year(d) >= 2021, 'Juneteenth', NULL) END,
        CASE ((day(d) + 6) // 7) || strftime(d, '. %A of %B')
            WHEN '3. Monday of January' THEN 'Martin Luther King Jr. Day'
            WHEN '3. Monday of February' THEN 'Washington''s Birthday'
            WHEN '1. Monday of September' THEN 'Labor Day' WHEN '2. Monday of October' THEN 'Columbus Day'
            WHEN '4. Thursday of November' THEN 'Thanksgiving Day' END,
        if(dayname(d) = 'Monday' AND month(d) = 5 AND month(d + 7) = 6, 'Memorial Day', NULL)) AS holiday_name
    FROM days
    WHERE holiday_name IS NOT NULL
)
SELECT d AS holiday_date, holiday_name, false AS observed FROM actual
UNION ALL SELECT d - 1, holiday_name, true FROM actual WHERE dayname(d) = 'Saturday'
UNION ALL SELECT d + 1, holiday_name, true FROM actual WHERE dayname(d) = 'Sunday'
