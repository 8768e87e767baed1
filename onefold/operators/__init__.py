"""DataFrame transformations that do not write tables or depend on the current time."""
