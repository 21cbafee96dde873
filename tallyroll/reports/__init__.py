"""Reports on stored expenses: rankings, shares, time series, listings and alerts."""
