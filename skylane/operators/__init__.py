"""DataFrame-to-DataFrame operators: cleaning, reports, metrics, sampling and
validation."""
