"""Reading tables with declared schemas, parsing queue messages, and sinks."""
