"""DataFrame operators: each takes and returns DataFrames and works the same in batch and
streaming plans unless its docstring says otherwise."""
