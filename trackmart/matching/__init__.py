"""Entity resolution for artist names and recordings."""
