"""The study's building blocks, each a function of DataFrames."""
