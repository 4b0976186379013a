WITH subject AS {{_archive_then}}
SELECT * EXCLUDE (t) FROM {{_session}}
