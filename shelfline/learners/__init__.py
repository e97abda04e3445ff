"""NumPy routines that run on individual series inside Spark tasks."""
