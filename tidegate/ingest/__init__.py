"""Parse raw change data capture (CDC) messages and trigger events into typed rows."""
