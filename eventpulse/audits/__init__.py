"""Data quality and health audits for the pollers, queue, feed and store."""
