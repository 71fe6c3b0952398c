"""Jobs: each reads a data folder and returns a DataFrame; the refresh composes them."""
