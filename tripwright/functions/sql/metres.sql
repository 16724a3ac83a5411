CASE WHEN $1 IS NOT NULL AND $3 IS NOT NULL THEN 2 * 6378100 * asin(sqrt(least(1,
    pow(sin(radians($3 - $1) / 2), 2) + cos(radians($1)) * cos(radians($3)) * pow(sin(radians($4 - $2) / 2), 2)))) END
