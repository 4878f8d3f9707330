"""End-to-end jobs (publish, gate, load) and the per-query entry points."""
