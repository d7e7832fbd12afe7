"""Named queries, jobs with file outputs, batch-merged tables and the SQL twin of each query."""
