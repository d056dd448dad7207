"""Column expressions. Every function returns a JVM-side `Column`; none uses a Python UDF."""
