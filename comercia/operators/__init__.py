"""Schema-independent DataFrame operators used by the retail jobs."""
