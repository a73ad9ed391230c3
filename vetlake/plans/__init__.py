"""Batch jobs that write to the warehouse. Each can be rerun after an interruption without duplicating rows."""
