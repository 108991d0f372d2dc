SELECT drop_date, count(*) AS row_count FROM ${plans.cleansed_tracks} GROUP BY ALL
