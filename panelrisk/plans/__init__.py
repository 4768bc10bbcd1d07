"""Batch jobs that validate their input, chain operators and write to an output directory."""
