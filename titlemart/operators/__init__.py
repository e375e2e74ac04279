"""Generic DataFrame operators, independent of the catalog and designed to handle heavily skewed keys."""
