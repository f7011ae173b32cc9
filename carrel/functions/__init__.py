"""Column expressions for text, numbers, timestamps and JSON values. All of them run in the JVM."""
