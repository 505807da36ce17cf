"""Data sources and sinks: log files, warehouse tables, the archive and JDBC."""
