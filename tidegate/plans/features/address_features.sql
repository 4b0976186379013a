WITH subject AS {{_archive_now}}
SELECT * FROM {{_destination}}
