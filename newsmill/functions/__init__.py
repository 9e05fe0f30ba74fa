"""Column expressions for timestamps, text and JSON values. All of them run inside the JVM."""
