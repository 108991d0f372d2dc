"""Chart rankings, trends, market metrics and sketch-based approximations for analysts."""
