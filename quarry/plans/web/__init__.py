"""Web analytics over raw hits: sessions, funnel, traffic, channels, cohorts, table calcs."""
