"""Sources and sinks: table reading, landing payloads, JSON staging input, prices."""
