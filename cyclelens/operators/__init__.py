"""DataFrame transformations, from skew-safe building blocks to features, labels and reports."""
