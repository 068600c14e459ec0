"""Sources and sinks: landed tables, CSV files, archives and warehouse storage."""
