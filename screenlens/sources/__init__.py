"""I/O for input tables, CSV files, the export archive, stored tables and the shared workspace folder."""
