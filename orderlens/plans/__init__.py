"""End-to-end jobs: the report job, history jobs and per-table entry points."""
