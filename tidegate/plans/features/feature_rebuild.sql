WITH changes AS {{cdc_decode}}
SELECT * FROM {{_scored_changes}}
