SELECT DISTINCT * EXCLUDE (landed_id, pos) FROM landed_ad_snapshots
