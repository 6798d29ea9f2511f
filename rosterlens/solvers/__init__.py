"""Model solvers that aggregate sufficient statistics in Spark and solve small systems in NumPy."""
