"""I/O for input tables, CSV files, saved results and the shared working directory."""
