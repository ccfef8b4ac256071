"""Running streaming queries: draining available input, fixed-interval
triggers, per-batch audits and several independent queries in one app."""
