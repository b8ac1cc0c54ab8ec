"""DataFrame -> DataFrame operators of intake, costing, conversion and the ledgers."""
