"""End-to-end jobs. Each takes its inputs and outputs from the caller and is safe to rerun."""
