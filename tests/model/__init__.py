"""Pure-Python brute-force reference model: handles one message at a time, uses no library code."""
