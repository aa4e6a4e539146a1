"""Column-expression helpers shared by the jobs (string cleaning with Python-style
semantics, expressed with built-in Spark functions)."""
