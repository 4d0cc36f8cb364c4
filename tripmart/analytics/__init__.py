"""Reports on destinations, travellers and routes. Each returns a DataFrame."""
