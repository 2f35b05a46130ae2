"""Models trained on the logs. Log lines are aggregated in Spark first; only fitted parameters are collected."""
