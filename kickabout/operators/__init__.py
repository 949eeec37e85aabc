"""DataFrame transformations.

Every operator is designed for skewed inputs in which a single hot key may hold a third of the
rows; its docstring explains how it handles the skew.
"""
