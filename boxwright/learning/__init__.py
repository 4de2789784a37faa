"""Models trained on the cluster. Each provides ``fit``, which uses only the rows passed to it, and ``predict``."""
