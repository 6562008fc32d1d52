"""End-to-end jobs, from raw sheets to published results."""
