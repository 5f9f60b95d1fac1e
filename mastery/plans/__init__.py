"""End-to-end jobs: lanes, refreshes and the named reports."""
