"""DataFrame-in, DataFrame-out analytics over any table with a binary label or a risk score."""
