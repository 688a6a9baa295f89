"""DataFrame-in, DataFrame-out operators.  Each works on batch DataFrames over
whole tables; arrival-order operators take an explicit ``seq`` column."""
