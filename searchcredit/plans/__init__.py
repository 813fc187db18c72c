"""End-to-end jobs: from a directory of tables (or hit-log files) to results."""
