"""NumPy kernels that Spark tasks apply to one bounded batch of rows at a time."""
