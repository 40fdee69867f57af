"""DataFrame-to-DataFrame operators: lazy, parameterised by column names, stages and thresholds."""
