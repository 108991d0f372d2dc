SELECT artist_name, release_date,
       lag(release_date) OVER (PARTITION BY artist_name ORDER BY release_date) AS previous_release,
       (release_date - previous_release)::INT AS days_since
FROM staged_tracks
WHERE artist_name IS NOT NULL AND release_date IS NOT NULL
GROUP BY 1, 2
