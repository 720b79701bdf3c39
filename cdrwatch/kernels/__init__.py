"""NumPy steps that run inside tasks, each on one Arrow batch or on a summary of bounded size."""
