"""Sources and sinks: feed specs, raw tables, monthly delivery files, layer tables."""
