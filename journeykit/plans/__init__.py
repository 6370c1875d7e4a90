"""Batch jobs that combine operators, validate the result and write it to a ``Workspace``."""
