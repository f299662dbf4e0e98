"""Jobs and queries over a folder of the flow's tables."""
