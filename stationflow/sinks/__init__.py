"""Writers for the observation store, registries and station lists."""
