"""Change history from snapshots of the raw station table, which a full reload would overwrite."""
