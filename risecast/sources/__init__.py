"""I/O for input tables, the raw folder, datasets, results and the quote vendor."""
