"""The jobs: each reads the landed tables of a folder and returns a DataFrame."""
