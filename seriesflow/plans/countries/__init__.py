"""Jobs for country-level data: outbreak trackers, the wide country feed and populations."""
