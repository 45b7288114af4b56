"""Storage layer for intermediate results, stored tables, reports and logs."""
