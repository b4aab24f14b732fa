"""Data mining: market basket analysis and customer entity resolution."""
