"""Batch jobs that write the bronze, silver and gold layers."""
