"""DataFrame transformations from search responses to the star schema."""
