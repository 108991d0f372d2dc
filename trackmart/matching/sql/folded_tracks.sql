SELECT *, lower(trim(regexp_replace(artist_name, '[\t-\r\x85\pZ]+', ' ', 'g'))) AS folded_artist,
       lower(trim(regexp_replace(track_name, '[\t-\r\x85\pZ]+', ' ', 'g'))) AS folded_title
FROM staged_tracks
