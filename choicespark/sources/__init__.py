"""I/O for input tables, CSV sources, output tables and the shared directory."""
