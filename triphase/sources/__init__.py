"""Sources and sinks: JSON lines, CSV, Bronze landing and reading, the Silver table."""
