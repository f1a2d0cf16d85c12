"""Statistical models fitted on price history and watch lists."""
