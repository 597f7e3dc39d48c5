"""Two-year forecasts of plan cash values and economic indicators."""
