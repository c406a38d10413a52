"""End-to-end jobs that read from input paths and write their results."""
