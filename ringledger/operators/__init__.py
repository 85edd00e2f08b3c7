"""Lazy DataFrame operators: cleaning, unpivoting, history, features,
snapshots and roster lookups."""
