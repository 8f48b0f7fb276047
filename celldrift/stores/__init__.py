"""Tables that persist across runs, each laid out for its read and update patterns."""
