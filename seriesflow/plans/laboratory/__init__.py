"""Jobs that process laboratory test counts."""
