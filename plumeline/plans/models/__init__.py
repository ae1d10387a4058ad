"""Models fitted to the archive: forecasts, estimates, clusters, biases and source apportionment."""
