"""Persistent tables that later runs update in place. All updates are idempotent."""
