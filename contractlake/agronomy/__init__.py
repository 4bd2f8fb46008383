"""Agronomic analyses of cleaned yield and weather data."""
