"""Utilities that make operators resilient to data skew, large lookup tables and executor loss."""
