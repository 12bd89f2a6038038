"""DataFrame transformations. Those without aggregation also support streaming DataFrames."""
