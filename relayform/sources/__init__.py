"""Message sources and sinks: stored topics, folders, live topics."""
