"""End-to-end jobs and reports over the input tables."""
