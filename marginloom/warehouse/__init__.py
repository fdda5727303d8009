"""Transform text exports into a star schema: type casting, cleaning, dimensions and facts."""
