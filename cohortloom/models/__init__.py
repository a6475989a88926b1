"""Statistical models over a feature table. Rows stay on the executors; only fixed-size aggregates are collected."""
