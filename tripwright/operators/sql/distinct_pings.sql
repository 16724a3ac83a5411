SELECT DISTINCT * FROM {{valid_pings}}
