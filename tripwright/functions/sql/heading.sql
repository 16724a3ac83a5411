atan2(sin(radians($4 - $2)) * cos(radians($3)),
    cos(radians($1)) * sin(radians($3)) - sin(radians($1)) * cos(radians($3)) * cos(radians($4 - $2)))
