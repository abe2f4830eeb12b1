"""Column expressions. Every function takes and returns ``Column`` objects, so they
compile into Spark's generated code and never leave the JVM."""
