"""Air quality statistics: means, limits, indices and trends."""
