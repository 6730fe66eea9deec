"""Sources and sinks: tables, file stores, the web, CSV and databases."""
