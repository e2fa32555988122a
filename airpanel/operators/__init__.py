"""Operators: DataFrame-to-DataFrame steps over readings and their rollups."""
