SELECT * FROM {{speed_samples}} WHERE speed > 50
