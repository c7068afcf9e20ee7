"""Models trained on recipes, curated ingredient names and moderator labels."""
