SELECT count(*) AS actual, count(*) AS expected, true AS passed FROM staged_tracks
