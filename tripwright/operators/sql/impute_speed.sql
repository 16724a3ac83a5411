SELECT bus_id, seq, event_id, event_ts, filled AS speed, s.speed IS NULL AND filled IS NOT NULL AS imputed
FROM {{segments}} s
