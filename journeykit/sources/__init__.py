"""I/O for input tables, raw CSV logs, stored tables, upserts and temporary storage."""
