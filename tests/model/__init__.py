"""Brute-force reference model in plain Python. Processes one message at a time and shares no code with the library."""
