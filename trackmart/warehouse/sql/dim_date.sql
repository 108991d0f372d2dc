WITH days AS (
    SELECT unnest(generate_series(min(release_date), max(release_date), INTERVAL 1 DAY))::DATE AS day
    FROM staged_tracks
)
SELECT day AS calendar_date, year(day)::INT AS calendar_year, quarter(day)::INT AS calendar_quarter,
       date_trunc('month', day)::DATE AS month_start, isoyear(day)::INT AS iso_year,
       week(day)::INT AS iso_week, isodow(day)::INT AS iso_weekday,
       EXISTS (SELECT 1 FROM staged_tracks WHERE release_date = day) AS has_releases
FROM days
