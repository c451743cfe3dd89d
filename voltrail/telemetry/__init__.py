"""Transform raw messages into the readings, status events, sums and time series that all jobs consume."""
