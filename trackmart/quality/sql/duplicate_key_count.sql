SELECT count(*) AS duplicate_track_ids FROM ${quality.duplicate_track_ids}
