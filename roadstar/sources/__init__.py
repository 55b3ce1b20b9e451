"""Sources of the accident warehouse."""
