"""Column expressions for parsing text, monetary amounts and timestamps. All run natively in the JVM."""
