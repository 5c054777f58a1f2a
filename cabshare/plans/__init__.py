"""End-to-end jobs that read, transform and write data, and report their results."""
