"""Column expressions shared by batch and streaming jobs, written as Spark SQL strings."""
