"""Sources and sinks: topic messages, arrival-ordered replays and versioned
result tables."""
