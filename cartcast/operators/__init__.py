"""DataFrame operators: slices of the log, per-user aggregates over one slice, daily activity, and
selecting and evaluating users."""
