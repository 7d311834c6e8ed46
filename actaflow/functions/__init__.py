"""Column -> Column building blocks: regex dialect helpers, the default rule
pack and text expressions."""
