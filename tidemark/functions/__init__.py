"""Column-level helpers built from Spark SQL expressions: price validity, exact price
units, NaN handling, UTC times, JSON and XML parsing."""
