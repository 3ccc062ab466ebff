"""Music catalogue: clean tracks and what goes with track popularity."""
