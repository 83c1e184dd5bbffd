"""Column-level building blocks: projections, text cleaning, parsing and audit stamps."""
