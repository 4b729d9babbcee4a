"""Table operators: each takes and returns DataFrames and stays lazy unless
its docstring says it runs an action (quality gates, snapshot writes)."""
