"""Per-image NumPy kernels that run inside Spark tasks. Images are (height, width, channel) arrays in BGR order."""
