"""DataFrame transformations. Each requires only the columns it references."""
