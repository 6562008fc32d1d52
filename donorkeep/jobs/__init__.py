"""End-to-end jobs: each reads an input directory, writes to an output directory and returns its main table."""
