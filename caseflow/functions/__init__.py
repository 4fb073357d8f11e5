"""Column expressions for activity names, timestamps, calendars and seeded sampling; all run inside the JVM."""
