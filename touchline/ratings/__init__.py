"""Team strength: Elo, schedule-adjusted ratings, attack and defence, and match forecasts."""
