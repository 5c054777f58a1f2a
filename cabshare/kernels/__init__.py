"""NumPy kernels that run inside Spark tasks, on inputs whose size is already bounded upstream."""
