WITH flight_dates AS (SELECT flight_date FROM (${flight_clean}))
${date_members}
