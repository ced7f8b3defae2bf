"""Jobs: building the star, analyses, reports, quality checks and publishing."""
