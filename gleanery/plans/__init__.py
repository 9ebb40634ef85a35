"""End-to-end jobs that chain operators and write results to caller-provided directories."""
