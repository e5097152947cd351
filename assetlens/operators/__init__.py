"""DataFrame-to-DataFrame operators: cleaning, reconciliation, profiling,
distribution statistics, sampling and fault injection, dashboard tables."""
