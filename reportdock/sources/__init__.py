"""I/O for directories, stored tables, CSV files, object storage and the portal."""
