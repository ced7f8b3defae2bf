"""Column-level helpers: text cleaning, money arithmetic and calendar parts."""
