"""Column expressions built from Spark SQL functions. Arguments of type `str` are column names."""
