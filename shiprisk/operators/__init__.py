"""DataFrame -> DataFrame operators of the product, grouped by area."""
