"""Sources and sinks: exported tables, lake tiers, topics and raw files."""
