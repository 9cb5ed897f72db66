"""Sources and sinks: station CSV exports, the live sensor database, stage tables."""
