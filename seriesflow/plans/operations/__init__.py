"""Chart table refresh, run logging and chart queries."""
