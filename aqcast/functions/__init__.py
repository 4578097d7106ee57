"""Column expressions. All run in the JVM and return null for invalid values instead of raising."""
