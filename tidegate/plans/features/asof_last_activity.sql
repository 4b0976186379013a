WITH subject AS {{_archive_then}}
SELECT * FROM {{_recency}}
