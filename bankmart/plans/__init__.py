"""Jobs that build and maintain the layers of the warehouse."""
