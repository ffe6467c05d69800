"""The queries and batch jobs, one module per subject, each with a sibling module of plain SQL."""
