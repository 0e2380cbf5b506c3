"""Plans that compose operators with sources and sinks: stored tables and daily jobs."""
