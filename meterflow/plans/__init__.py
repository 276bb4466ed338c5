"""End-to-end jobs: incremental loads, refreshes and the weekly run."""
