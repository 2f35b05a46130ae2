"""Column expressions over log lines, patterns and times. All of them run inside the JVM."""
