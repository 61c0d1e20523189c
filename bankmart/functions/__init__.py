"""Column expressions for cleaning and parsing raw strings into names, dates and amounts."""
