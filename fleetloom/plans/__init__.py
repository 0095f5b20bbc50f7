"""Job orchestration: input sources, write order, and recovery of interrupted runs."""
