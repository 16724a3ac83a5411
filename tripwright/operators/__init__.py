"""Transform raw pings into trip records: validate, sort, impute speeds, extract events and aggregate."""
