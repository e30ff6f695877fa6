"""Column expressions for post text, dates and search arguments. All of them run inside the JVM."""
