"""Column expressions shared by the jobs: parsing, status sets, bands, draws."""
