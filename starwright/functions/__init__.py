"""Column expressions for text, timestamps, numbers, null-safe logic and tail probabilities."""
