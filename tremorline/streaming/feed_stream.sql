SELECT * FROM {{feed_scan}}
