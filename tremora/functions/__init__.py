"""Column expressions. Each takes column names and returns a ``Column`` that runs in the JVM."""
