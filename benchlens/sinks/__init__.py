"""Writers for per-run result folders and the combined results file."""
