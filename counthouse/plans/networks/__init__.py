"""Graph analyses of the relationships between accounts, client units and loans."""
