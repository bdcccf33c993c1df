"""Column expressions for text, dates and sales measures. All of them run inside the JVM."""
