"""Statistical models of how customers respond to marketing."""
