"""DataFrame-to-DataFrame operators: validation, checks, dedupe, merges and history."""
