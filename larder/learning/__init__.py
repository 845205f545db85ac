"""Models that are trained on the graph, persisted, and reloaded for scoring."""
