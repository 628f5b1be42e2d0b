"""DataFrame operators.  Each takes and returns DataFrames, batch or streaming."""
