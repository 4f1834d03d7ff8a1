SELECT * FROM {{readings_with_customers}} WHERE kwh_reading > 0
