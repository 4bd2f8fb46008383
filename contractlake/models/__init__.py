"""Models fitted on cleaned yield and weather data. Per-lot parameters stay in DataFrames."""
