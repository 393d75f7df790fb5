"""Sources and sinks: landed tables, sheet files, logs and exports."""
