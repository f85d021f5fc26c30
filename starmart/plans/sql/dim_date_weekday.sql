SELECT *, CAST(dayofweek(calendar_date) + 1 AS INTEGER) AS weekday,
       strftime(calendar_date, '%A') AS weekday_name,
       strftime(calendar_date, '%Y-%m') AS year_month
FROM dim_date
