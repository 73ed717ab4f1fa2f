"""Writers for report directories and incrementally updated tables."""
