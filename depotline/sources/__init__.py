"""Sources and sinks: landed feeds, landed text, and stored tables."""
