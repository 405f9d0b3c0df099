"""Data sources and SQL table registration: declared input tables, the catalog API and databases."""
