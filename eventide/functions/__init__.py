"""Column expressions shared by the jobs: parsing, cleaning, labelling and arithmetic."""
