"""I/O for source tables, outputs and intermediate results."""
