"""DataFrame transformations whose results do not depend on input row order."""
