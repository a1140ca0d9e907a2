"""The jobs: the retail load and its warehouse, master data, marts, quality reports, toll analyses."""
