"""Reading the input tables and writing and reading the stores."""
