"""DataFrame-to-DataFrame operators: evaluation, cleaning, splitting, runs, scoring."""
