"""Jobs that process the regional feed of cases and hospital occupancy."""
