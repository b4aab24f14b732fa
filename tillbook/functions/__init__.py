"""Column expressions for parsing, labels, monetary amounts and dates. All run in the JVM."""
