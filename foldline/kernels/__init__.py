"""NumPy helpers that run inside tasks, on batches whose size Spark has already bounded."""
