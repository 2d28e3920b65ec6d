"""Column expressions for listing text, numbers, credits, keys and snapshots. All run natively in the JVM."""
