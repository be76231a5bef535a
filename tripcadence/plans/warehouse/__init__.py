"""Jobs that build and maintain the star schema."""
