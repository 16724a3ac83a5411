SELECT bus_id, dongle_id, driver_id, driver_phone_id FROM {{bus_records}}
