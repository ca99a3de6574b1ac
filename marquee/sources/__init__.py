"""Sources and sinks: landed API responses, CSV exports and tables, JDBC."""
