"""Graph analysis of trips: passenger flows between zones, and bases that share vehicles."""
