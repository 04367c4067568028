"""DataFrame transformations that summarise and model exports."""
