"""Jobs that compose operators and write their results idempotently, so they are safe to retry."""
