"""Input table readers and result writers."""
