"""Jobs: each takes DataFrames (or a folder of tables) and returns the answer DataFrame."""
