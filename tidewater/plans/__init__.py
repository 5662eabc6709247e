"""Multi-step warehouse jobs: incremental day loads, backfills and the full refresh."""
