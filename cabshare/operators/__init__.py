"""DataFrame operators for cleaning, features, pairing and matching, plus shared utilities."""
