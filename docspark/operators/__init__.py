"""DataFrame-level operators: each takes and returns DataFrames and works on batch inputs;
those that keep no state across rows also work on streams."""
