"""Models trained on the logs. Each job trains, saves, scores and reports quality metrics."""
