"""Jobs over the recorded and stored tables. Each takes a session and the folder holding the tables."""
