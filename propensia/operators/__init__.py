"""DataFrame operators: profiling, segments, features, splits, metrics, merges."""
