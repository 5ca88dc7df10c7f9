"""End-to-end runs: the nightly appointment report, feed extracts and backfills."""
