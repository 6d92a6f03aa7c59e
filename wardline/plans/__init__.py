"""Jobs over a data folder: each takes the session and the folder and returns a DataFrame."""
