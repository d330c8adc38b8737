"""Jobs: each reads the raw tables of one data folder and returns a DataFrame."""
