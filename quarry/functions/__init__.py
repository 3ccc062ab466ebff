"""Column expressions built from Spark's built-in functions (JVM-side, codegen'd)."""
