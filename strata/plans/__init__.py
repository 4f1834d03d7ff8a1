"""Domain pipelines: energy metering, retail orders, taxi trips, database loads, support tickets."""
