"""Generic DataFrame operators used by the warehouse plans."""
