"""Update stored tables incrementally from change messages instead of rebuilding them."""
