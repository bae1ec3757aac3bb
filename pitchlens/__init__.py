"""pitchlens: Spark analytics for live football matches and their online audience."""
