"""Models that transform the raw rate table into the star schema."""
