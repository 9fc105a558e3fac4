"""Logical plans of the pipeline: bronze, silver and gold as DataFrame functions."""
