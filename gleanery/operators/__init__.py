"""DataFrame transformations from stored API responses to catalog rows, plus shared utilities."""
