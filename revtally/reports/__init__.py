"""Reports as DataFrame transformations, independent of file paths and the system clock.

Unless documented otherwise, rows are not deduplicated, string comparisons are exact, nulls form
their own group, and null join keys never match. Final sorts end with the report's key to avoid
skew, because a sort sends all tied rows to the same task.
"""
