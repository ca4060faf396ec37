"""The delay OLAP cube: seventeen additive measures, grouped by any attributes of the star schema."""
