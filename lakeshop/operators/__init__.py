"""DataFrame-to-DataFrame logic: change decoding and apply modes, type-4 dimensions, the star schema, analytics and checks."""
