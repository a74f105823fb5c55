"""Business transformations of each layer, as DataFrame-to-DataFrame functions."""
