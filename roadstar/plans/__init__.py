"""Plans of the accident warehouse."""
