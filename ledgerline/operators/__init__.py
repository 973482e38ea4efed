"""DataFrame-in, DataFrame-out operators, chained with ``df.transform``."""
