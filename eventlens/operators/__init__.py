"""Generic DataFrame operators that the domain jobs are built from."""
