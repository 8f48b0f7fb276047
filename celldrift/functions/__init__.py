"""Column expressions for telemetry values. They run in the JVM and never throw on dirty input."""
