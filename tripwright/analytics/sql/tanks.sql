SELECT bus_id, tank_litres FROM buses WHERE isfinite(tank_litres) AND tank_litres > 0
