"""DataFrame-in, DataFrame-out operators: user history (scd2), engagement and activity facts."""
