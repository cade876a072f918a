"""End-to-end jobs that read inputs, run operators and write to an output directory."""
