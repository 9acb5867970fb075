"""Data lake jobs: each reads one layer, applies operators and writes the next layer."""
