"""Jobs that process weekly and yearly all-cause mortality."""
