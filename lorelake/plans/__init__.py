"""Batch jobs that combine operators, validate the output and publish it. All are safe to rerun."""
