"""Follow-up analyses of the event study: significance, distributions, timing and benchmarks."""
