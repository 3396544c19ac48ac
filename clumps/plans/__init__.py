"""End-to-end analyses (CURE, hybrid, sweeps, evaluation) and the queries built on them."""
