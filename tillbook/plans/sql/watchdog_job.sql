SELECT * FROM judged_feeds
