"""Data quality reports on the input and the effects of cleaning."""
