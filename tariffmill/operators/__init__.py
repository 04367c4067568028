"""DataFrame transformations that build and validate master tables and trade facts."""
