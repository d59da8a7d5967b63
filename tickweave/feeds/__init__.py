"""Wire formats for the trade, price and market feeds. All functions support batch and streaming DataFrames."""
