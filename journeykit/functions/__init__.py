"""Column expressions for timestamps, ratios and behaviour rules, all evaluated natively in the JVM."""
