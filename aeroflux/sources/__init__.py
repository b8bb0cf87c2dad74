"""Sources and sinks: stored tables, message decoding, and the topic transport."""
