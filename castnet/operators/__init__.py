"""DataFrame transformations.

`reduce`, `skew`, `ordered`, `pairs` and `overlap` are general-purpose operators that stay balanced
under key skew. The other modules apply them to the catalogue.
"""
