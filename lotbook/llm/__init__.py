"""Preparation of language-model training text: one module per operator.

The operators take DataFrames and return DataFrames; the function of each
module named after its job reads the table folder and applies the operator.
"""
