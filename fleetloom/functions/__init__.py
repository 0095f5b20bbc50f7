"""Column expressions for parsing and validating raw values. All of them run inside the JVM."""
