"""The jobs as plans: each reads tables from a folder and returns its result DataFrame."""
