WITH subject AS {{_archive_then}}
SELECT id, withdrawal_fan_in, deposit_fan_out FROM {{_destination}}
