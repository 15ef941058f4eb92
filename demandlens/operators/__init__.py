"""DataFrame operators of the forecast: each takes and returns DataFrames."""
